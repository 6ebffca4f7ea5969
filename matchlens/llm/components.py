"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (columns ``a`` and ``b``) with the smallest node it can reach, as ``node, root``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours.  Both keep
    components whole and turn them into stars in few rounds.  Edges stay
    distributed; each round ends in a checkpoint.
    """
    shared_root(edges.sparkSession)
    edges = edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").filter("a <> b").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
        large = both.filter("b > a").join(least, "a").selectExpr("b AS a", "m AS b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").selectExpr("if(b = m, a, b) AS a", "m AS b").distinct().checkpoint()
        found = small.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            roots = small.select("b").distinct().selectExpr("b AS node", "b AS root")
            return small.selectExpr("a AS node", "b AS root").union(roots)
        edges, state = small, found
