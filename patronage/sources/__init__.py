"""Readers and writers for typed tables, raw text files, stored tables and reports."""
