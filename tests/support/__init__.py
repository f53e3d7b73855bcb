"""Test helpers: synthetic tables, assertions and a sequential star schema reference model."""
