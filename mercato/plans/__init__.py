"""Reports, analytics, data-quality checks and ingestion jobs built from operators."""
