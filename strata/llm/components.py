"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from strata.session import new_workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, as ``node`` and ``root``.

    ``edges`` has the columns ``a`` and ``b`` in any direction.  Every round
    links each node's neighbours to its smallest neighbour, first the larger
    ones and then the smaller ones, so paths shrink by half or more and the
    edges end as stars around the roots.  Neighbours are never gathered: a
    minimum per node is joined back.  Nodes without edges do not appear.
    """
    spark = edges.sparkSession
    folder = new_workspace(spark, "components")
    current = (edges.where("a != b")
               .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    step = 0
    while True:
        path = f"{folder}/step-{step}"
        current.write.parquet(path)  # cuts the lineage
        current = spark.read.parquet(path)
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return (current.select(F.col("a").alias("node"), F.col("b").alias("root"))
                    .union(current.select("b", "b")).distinct())
        state = now
        step += 1
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a != b").distinct()
        # Here every edge points down, so a node's smaller neighbours are its rows.
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        current = (larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .union(least).where("a != b").distinct())
