"""DataFrame-to-DataFrame operators of the quote pipeline.

Each operator takes and returns DataFrames and uses only built-in Spark
expressions, so it serves batch reads and streaming plans alike.
"""
