"""Readers and writers for input tables, landed files, stored tables, CSV exports and databases."""
