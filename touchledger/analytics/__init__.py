"""Reports and data quality checks, implemented as DataFrame transformations that write no tables."""
