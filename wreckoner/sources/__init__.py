"""I/O for stored tables, scratch storage, CSV files and the input manifest."""
