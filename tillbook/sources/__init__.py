"""Readers and writers for input tables, text files, scratch tables and published snapshots."""
