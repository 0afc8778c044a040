"""Preparation of text corpora for language-model training: dedup, filtering, scoring, tokens."""
