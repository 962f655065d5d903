"""Operators that clean and prepare text corpora for language-model training."""
