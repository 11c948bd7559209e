"""Readers and writers: tables, observatory file formats, feed payloads and SQL databases."""
