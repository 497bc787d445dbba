"""Connected components of a graph kept in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoflow.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``edges(a, b)`` (both long).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours likewise.
    Both keep the components and turn each into a star around its smallest
    node in a logarithmic number of steps.  Each step is one aggregation and
    one equi-join; its edges are written to the shared folder, and only a row
    count and a checksum reach the driver.

    Returns ``node, component``.  Nodes without an edge to another node do not
    appear; null ends are ignored.
    """
    a, b = F.col("a"), F.col("b")
    links = stored(
        edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "component_edges"
    )
    before = None
    while True:
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # Larger neighbours move to the smallest node around.
        links = both.join(lowest, "a").where(b > a).select(b.alias("a"), F.col("low").alias("b")).distinct()
        # Smaller neighbours, and the node itself, move to the smallest one.
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(lowest, "a").select(F.explode(F.array(a, b)).alias("a"), F.col("low").alias("b"))
        links = stored(moved.where(a != b).distinct(), "component_edges")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(a.alias("node"), b.alias("component")).unionByName(
                links.select(b.alias("node"), b.alias("component")).distinct()
            )
        before = now
