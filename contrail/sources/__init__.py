"""Readers and writers: declared-schema tables, HTML review pages, CSV, snapshots."""
