"""Sinks: the partitioned Parquet store and the text quality report."""
