"""Readers and writers: table files, captured search pages, catalog layers."""
