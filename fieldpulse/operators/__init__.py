"""DataFrame operators: cleaning, enrichment, time series, quality and statistics."""
