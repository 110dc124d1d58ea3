"""Readers and writers: declared-schema extracts, files, catalog tables and messages."""
