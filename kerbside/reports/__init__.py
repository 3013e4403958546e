"""Reports on fleet activity, data collection, data quality and storage."""
