"""Readers for the raw inputs: line tables, delimited text, CSV, messages, file trees."""
