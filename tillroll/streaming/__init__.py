"""Structured Streaming versions of the ledger, order, rating and courier jobs."""
