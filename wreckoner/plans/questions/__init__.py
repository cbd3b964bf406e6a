"""The eight crash questions in standard, exploratory and as-worded variants, and their reports."""
