"""Structured Streaming jobs that keep ledger state and statements current."""
