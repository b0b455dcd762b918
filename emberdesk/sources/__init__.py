"""Data sources: stored tables, feed files and relational databases."""
