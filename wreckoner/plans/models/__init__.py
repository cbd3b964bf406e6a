"""Statistical and machine learning models.

Spark first aggregates the rows into each model's sufficient statistics, so fitting takes one pass
over the data regardless of the number of optimiser iterations.
"""
