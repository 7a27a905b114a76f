"""Publishing rows to a topic: a Kafka topic, or the same envelope appended to a Parquet log.

The Parquet log is a folder partitioned by topic whose rows carry the standard envelope, so
it can be read back with the topic readers. Streaming appends use the file sink's own commit
log, so a restart from the same checkpoint never publishes a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_stream(messages: DataFrame, checkpoint: str, log_path: str | None = None,
                   kafka: dict[str, str] | None = None, available_now: bool = True,
                   processing_time: str | None = None):
    """Start a streaming append of messages to a topic; returns the started query."""
    if kafka is not None:
        writer = messages.select("key", "value", "topic").writeStream.format("kafka").options(**kafka)
    else:
        writer = messages.writeStream.format("parquet").partitionBy("topic").option("path", log_path)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=available_now) if available_now else writer
    return writer.start()
