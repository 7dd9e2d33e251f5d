"""Source readers for input tables, landed responses and newline-delimited JSON files."""
