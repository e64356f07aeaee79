"""martflow: a shop's real-time warehouse as Spark DataFrame jobs.

Behaviour logs and database change records go in; cleaned detail streams,
joined wide facts, ten-second summaries and the daily serving queries over
them come out.  Every job is a function from DataFrames to a DataFrame, so
the same code backs a batch backfill and, where it says so, a Structured
Streaming query.
"""

__version__ = "0.1.0"
