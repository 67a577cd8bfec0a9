"""Storage for job output and state: atomically committed directories of Parquet or text."""
