"""Readers for the ledger feed and its master data, and statement writers."""
