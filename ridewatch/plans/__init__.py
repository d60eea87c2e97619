"""Queries over the ride tables: each is a function of (spark, folder) that
reads the tables it needs from ``folder`` and returns a DataFrame. Where the
result can be stated in SQL, a reference query for DuckDB sits beside it,
written over views named after the tables."""
