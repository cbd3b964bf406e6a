"""Structured Streaming jobs that incrementally update tables as reports arrive.

Reports can arrive months late, so the jobs use no watermarks and never drop late data. State is
stored in RocksDB or in tables, never on the heap. Every job can be stopped at any point and
restarted with the same output directory without losing or duplicating rows.
"""
