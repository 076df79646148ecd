"""Readers for the log, the request log, the consumer's logs and the stored ledger and rollups."""
