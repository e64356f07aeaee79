"""Training-data operators: tokenising, deduplicating, filtering and mixing text corpora."""
