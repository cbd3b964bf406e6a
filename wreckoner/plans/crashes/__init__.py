"""Crash-level tables, outcome comparisons, trends, and vehicle crash histories."""
