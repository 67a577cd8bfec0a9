"""Batch jobs and reports. The SQL that defines each result is in ``sql/``."""
