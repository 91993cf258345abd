"""Reusable DataFrame operators: matching, de-duplication, keys, ranking, sequences, graphs, tables, quality."""
