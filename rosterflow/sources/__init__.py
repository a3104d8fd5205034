"""Readers and writers: landed tables, CSV files, result archives, the audience registry."""
