"""Readers and writers for raw input files, message topics, keyed tables and databases."""
