"""Readers for audit-file tables, and writers that make interrupted runs safe to retry."""
