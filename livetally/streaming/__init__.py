"""Structured Streaming jobs. The SQL that defines each final result is in ``sql/``."""
