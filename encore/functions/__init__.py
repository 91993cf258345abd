"""Column expressions: event time, text cleaning, ids and keys, whole-number storage."""
