"""eventide: change-feed, message-topic and metric pipelines on Spark.

Every operator is a plain DataFrame or Column function, so the same code runs in batch
jobs and in Structured Streaming queries.
"""

__version__ = "0.1.0"
