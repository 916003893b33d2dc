"""Structured Streaming utilities for starting queries and managing state across micro-batches."""
