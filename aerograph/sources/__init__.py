"""Readers and writers at the edges: Parquet tables, the message topic, the stores."""
