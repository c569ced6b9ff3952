"""Training-data operators: deduplication, tokenising, packing, formatting, privacy and quality."""
