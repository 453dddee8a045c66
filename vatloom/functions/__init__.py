"""Reusable column expressions for accounts, journals, amounts, dates and text."""
