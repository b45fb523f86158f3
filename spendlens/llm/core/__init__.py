"""Shared corpus utilities: Arrow tasks, staging tables, word tokenisation, packed blocks and connected components."""
