"""Tax returns, listings and statements generated from the ledger for finance teams."""
