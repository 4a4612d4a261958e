"""Readers and writers: declared-schema table scans, CSV export and scratch storage."""
