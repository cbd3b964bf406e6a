"""Search, indexing, fuzzy grouping and classification of free-text charges and damage notes."""
