"""Text-corpus operators for language-model training data: tokens, mixing, filtering, duplicates and search."""
