"""Text preprocessing for language models: filtering, deduplication, scanning and tokenization."""
