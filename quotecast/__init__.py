"""quotecast: market-bar and social-post sentiment analytics on Spark.

Batch jobs turn raw bar exports, broker messages and post archives into typed
tables, calendar profiles, lagged feature rows and trained MLlib models; the
streaming jobs apply the same column expressions to live message streams to
produce next-minute price forecasts and buy/sell shares per minute.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark's
own operators, so Catalyst prunes columns, pushes filters to the Parquet scan
and plans the shuffles.
"""

__version__ = "0.1.0"
