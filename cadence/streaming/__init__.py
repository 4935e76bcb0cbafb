"""Incremental versions of the ledger, segment and scoring jobs on Structured Streaming."""
