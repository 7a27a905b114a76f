"""Steps shared by the corpus operators: intermediate tables and the usual document columns."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sources.tables import new_run_dir

_BREAK = re.compile(rb"[ \n]")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table in the cluster's shared state folder and read it back.

    The written table cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of ``docs``, a null text read as empty; every other column is left behind."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def rows_named(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in the column ``doc_id`` of ``doc_ids``, without repeated rows.

    Of rows with the same doc_id and text, one stays. Rows without a doc_id cannot be named: of those with the same
    text, one stays too.
    """
    own = docs.doc_id.cast("long")
    named = stored(doc_ids.select(F.col("doc_id").alias("named_id")), "named_documents")
    repeated = stored(docs.select(own.alias("repeated_id")).groupBy("repeated_id").count().filter(
        "count > 1 AND repeated_id IS NOT NULL").select("repeated_id"), "repeated_documents")
    is_named, is_repeated = own == named.named_id, own == repeated.repeated_id
    # Only rows with a repeated id or none have their texts compared; the others pass as they are.
    once = docs.join(named, is_named, "left_semi").join(repeated, is_repeated, "left_anti")
    often = docs.join(repeated, is_repeated, "left_semi").join(named, is_named, "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(often).unionByName(docs.filter(own.isNull()).dropDuplicates(["text"]))


def slices(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """``text`` in parts of about ``size`` bytes that end before a blank or a line break."""
    at = 0
    while at < len(text):
        found = _BREAK.search(text, at + size)
        end = found.start() if found else len(text)
        yield text[at:end]
        at = end
