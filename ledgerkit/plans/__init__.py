"""Queries and jobs over a feed folder, each a function of (spark, folder)."""
