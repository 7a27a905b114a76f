"""Starting and driving streaming queries: fixed-interval micro-batches, bounded runs, fan-out."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

def micro_batch_run(writer: DataStreamWriter, checkpoint: str, seconds: float | None = None,
                    available_now: bool = False, query_name: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint, in fixed ``seconds`` batches or draining available input.

    With ``available_now`` the query processes everything present at start, in as many
    batches as the source's rate limits ask for, and then stops by itself.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif seconds is not None:
        w = w.trigger(processingTime=f"{seconds} seconds")
    return w.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a bounded (available-now) query; raise its failure if it failed."""
    if timeout_s is None:
        query.awaitTermination()
    else:
        finished = query.awaitTermination(timeout_s)
        if not finished:
            query.stop()
            raise TimeoutError(f"streaming query {query.id} still running after {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_fan_out(stream: DataFrame, branches: dict[str, Callable[[DataFrame], DataStreamWriter]],
                   checkpoint_root: str, available_now: bool = True) -> dict[str, StreamingQuery]:
    """Send one input stream to several sinks, each query with its own checkpoint and progress."""
    queries = {}
    for name, build in branches.items():
        queries[name] = micro_batch_run(build(stream), f"{checkpoint_root}/{name}", available_now=available_now)
    return queries
