"""Readers and writers: Parquet tables, JSONL dumps, gzip dump parts and CSV."""
