"""Text corpus operators: cleaning, deduplication, language ID, tokens, packing."""
