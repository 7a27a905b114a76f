"""Printing micro-batch results or records to the console for inspection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def console_sink(stream: DataFrame, rows: int = 10, checkpoint: str | None = None, truncate: bool = False,
                 available_now: bool = True):
    """Start a query printing up to ``rows`` rows of every micro-batch; returns the query."""
    writer = stream.writeStream.format("console").option("numRows", str(rows)) \
        .option("truncate", str(truncate).lower())
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def print_lines(column: str, out: Callable[[str], None] = print, limit: int | None = None
                ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function printing one text column of each (small) batch result."""
    def show(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(column).limit(limit) if limit else batch.select(column)
        for row in rows.toLocalIterator():
            out(row[0])
    return show
