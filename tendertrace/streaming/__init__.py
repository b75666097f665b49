"""Continuously maintained tables: streaming ledgers and the batch-refreshed ledger store."""
