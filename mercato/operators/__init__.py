"""DataFrame -> DataFrame steps: cleaning, parsing, repair, enrichment and offsets."""
