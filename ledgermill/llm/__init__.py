"""Training data preparation for language models: filtering, deduplication, mixing, tokenization and formatting."""
