"""Readers and writers: landed line tables, text files, sequence files."""
