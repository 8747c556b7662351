"""Operators that prepare text for language-model training: tokenising, filtering,
deduplicating, extracting, searching and packing documents at corpus scale."""
