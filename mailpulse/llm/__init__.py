"""Training-data preparation over document and page tables: cleaning, deduplication, mixing, encoding."""
