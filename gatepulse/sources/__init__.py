"""Readers for Parquet tables, text files, message topics, sockets and relational databases."""
