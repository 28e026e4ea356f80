"""Readers and writers for files, warehouses, topics and databases."""
