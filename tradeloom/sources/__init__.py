"""Readers and writers: CSV deliveries, JSON messages, Parquet tables and reports."""
