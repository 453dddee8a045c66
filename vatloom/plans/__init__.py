"""DataFrame transformations that build the 42-column VAT table from ledger lines."""
