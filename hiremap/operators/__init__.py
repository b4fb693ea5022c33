"""Operators that Spark has no single built-in for: keyed dedupe, skew-aware joins,
fuzzy company matching, file lifecycle and integrity."""
