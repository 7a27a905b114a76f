"""Connected components of a table of links, by alternating star contraction.

Every round hangs each node's larger neighbours under its smallest neighbour, then each node
under its smallest smaller one. The links shrink to one star per component in a few rounds
(logarithmic in practice), with grouped minima and equi-joins only, and no component is ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Links of every node's neighbours to the smallest node among them and itself.

    ``larger`` moves the neighbours above the node, otherwise those below it and the node itself.
    """
    if larger:
        around = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
        least = around.groupBy("low").agg(F.min("high").alias("top")).select(
            "low", F.least("low", "top").alias("top"))
        moved = around.filter("high > low").join(least, "low").select(F.col("top").alias("low"), "high")
    else:
        least = links.groupBy("high").agg(F.min("low").alias("top"))
        below = links.join(least, "high")
        moved = below.select(F.col("top").alias("low"), F.col("low").alias("high")).unionByName(
            least.select(F.col("top").alias("low"), "high"))
    return moved.filter("low < high").distinct()


def component_roots(links: DataFrame, job: str) -> DataFrame:
    """(node, root) for every node of ``links`` (low, high) except the roots themselves.

    The root is the smallest node of the component. Each round is written as a table under
    ``job``, so a lost executor never sets the work back by more than a round.
    """
    links = stored(links.select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high"))
                   .filter("low < high").distinct(), job)
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        links = stored(_hang(_hang(links, larger=True), larger=False), job)
