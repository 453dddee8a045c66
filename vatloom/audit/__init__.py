"""Checks on an audit file and its derived VAT table. They report issues without modifying data."""
