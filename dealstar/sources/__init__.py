"""Readers and writers: feed tables, lookups, staged tables and CSV files."""
