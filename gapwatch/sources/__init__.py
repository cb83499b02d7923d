"""Readers and writers for tables, topics, CSV files and scratch space."""
