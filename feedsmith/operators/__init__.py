"""DataFrame -> DataFrame operators: validation, deduplication, curation,
governance, search and reporting."""
