"""The individual steps of the eight questions, exposed as standalone queries.

Use them to inspect the intermediate rows and counts when debugging an unexpected result.
"""
