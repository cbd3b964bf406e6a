"""Batch jobs, organized by topic.

In each topic, ``queries`` defines entry points of the form ``query(spark, data_dir, **options)``,
``sql`` holds the equivalent plain SQL, and the other modules hold the DataFrame transformations.
"""
