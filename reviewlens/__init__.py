"""Business-review analytics on Spark.

The package turns raw JSON Lines deliveries of businesses, reviews, users and
tips into Parquet tables, computes the business and user marts, and offers the
roll-ups, rankings, histograms, sketches and models used to explore them.
Every operator is a function from DataFrames to a lazy DataFrame built from
Spark's native expressions, so Catalyst plans and distributes the work.

Sub-packages:

- ``functions``: column expressions (labels, rounding, ordering helpers).
- ``sources``: table loading, JSON Lines validation and conversion, mart I/O.
- ``operators``: marts, roll-ups, profiling, quality checks, trends,
  sketches and models.
- ``streaming``: Structured Streaming jobs over deliveries and reviews.
- ``plans``: the end-to-end pipeline and one job per named query.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
