"""Readers and writers: record tables, the gzip dump, the raw CSV folder, landed files."""
