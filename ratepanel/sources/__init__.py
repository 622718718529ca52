"""Readers and writers: landed tables, feed pages, CSV extracts, snapshots."""
