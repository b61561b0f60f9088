"""Readers and writers of the library's tables and files."""
