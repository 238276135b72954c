"""Structured Streaming forms of the replication and restatement loads."""
