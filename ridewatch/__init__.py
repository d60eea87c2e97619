"""Ride-event analytics on Spark.

Operators pair taxi START and END events, alert on rides that run over a time
limit or never end, count events per driver, price trips, add geographic
features and move events between JSON topics, text files, tables and JDBC.
Every operator is a function from DataFrame to DataFrame; the ones in
``streaming`` run on Structured Streaming, the rest on tables and, where they
are stateless, on streams too.
"""

__all__ = ["session", "schemas"]
