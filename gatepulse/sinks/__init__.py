"""Idempotent sinks for directory-based tables, topics, key-value stores and indexes."""
