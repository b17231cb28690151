"""Operators that prepare and score text corpora for language-model training."""
