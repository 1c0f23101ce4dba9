"""quotewise: bid-ask spread analytics for market quotes on Apache Spark.

The package reads quote messages from a topic (Kafka, or a folder of message
files standing in for it), decodes them into typed quotes, computes signed
bid-ask spreads, summarizes them per event-time window and keeps the results
as a time-series store that can be queried by metric or smoothed.

Every transformation is a ``DataFrame -> DataFrame`` function built from
built-in Spark SQL expressions, so the same code serves batch reads and
Structured Streaming. Importing the package has no side effects.
"""

__version__ = "0.1.0"
