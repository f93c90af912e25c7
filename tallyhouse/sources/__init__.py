"""Readers for text files, tab-separated feeds, skip files and the loaded tables."""
