"""DataFrame operators: enrichment, indicators, rankings, data quality and reports."""
