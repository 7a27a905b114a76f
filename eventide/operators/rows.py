"""Row selection on computed columns, evaluated once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Keep rows where ``condition`` holds, computing it once, next to the columns it reads.

    A plain ``filter`` on a column defined by an expensive expression (a JSON parse, a chain of
    regular expressions) is pushed below the projection that defines it, so the expression is
    evaluated once for the predicate and again for the output. Here the condition is computed
    in the same projection as the columns, and the kept rows are emitted by a generator
    (``inline`` of a zero- or one-element array) that the optimizer does not push filters through.
    """
    staged = df.withColumn("_keep", condition)
    row = F.struct(*[F.col(c) for c in df.columns])
    return staged.select(F.inline(F.when(F.col("_keep"), F.array(row))))


def flat_map(df: DataFrame, array_col: str, keep: list[str] | None = None, position: str | None = "pos",
             element: str = "element") -> DataFrame:
    """One row per element of ``array_col``, in list order; empty or null lists give no row.

    ``keep`` names the columns copied to every output row; ``position`` (1-based) is added
    unless it is None; struct elements are expanded into their fields.
    """
    kept = [F.col(c) for c in (keep if keep is not None else [c for c in df.columns if c != array_col])]
    exploded = df.select(*kept, F.posexplode(array_col).alias("_pos", "_el"))
    cols = [F.col(c) for c in exploded.columns if c not in ("_pos", "_el")]
    if position:
        cols.append((F.col("_pos") + 1).cast("int").alias(position))
    el_type = exploded.schema["_el"].dataType
    if el_type.typeName() == "struct":
        cols += [F.col(f"_el.{f.name}").alias(f.name) for f in el_type.fields]
    else:
        cols.append(F.col("_el").alias(element))
    return exploded.select(*cols)
