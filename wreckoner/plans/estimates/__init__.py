"""Cheaper approximations of exact queries: sketches with documented error, and crash sampling."""
