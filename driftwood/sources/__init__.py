"""Readers for tables, files, document dumps, topics and databases."""
