"""Replication and restatement jobs that write target tables."""
