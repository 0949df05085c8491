"""Readers for tables, text files, CSV dialects, message queues and databases."""
