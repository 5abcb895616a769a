"""Connected components of links between documents, by joins and grouping alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlysignal.sources.storage import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read again: later steps never compute it anew.

    Sums that are joined back to their rows are stored too. The join then
    deals out both sides itself, and Spark can split a key with very many rows.
    """
    path = f"{new_run_dir(df.sparkSession, 'corpus')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), where component is the smallest node reachable.

    Each pass first hangs every node's larger neighbours on its smallest one,
    then shortens the chains that arise. The number of passes grows with the
    logarithm of the longest chain. Both steps sum up within tasks first, so a
    node with very many links costs no more than its links.
    """
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        own = least.filter("a != m").select("a", F.col("m").alias("b"))
        hung = large.union(own).filter("a > b").distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("m"))
        small = hung.join(lowest, "a").select(F.greatest("b", "m").alias("x"), "m", "a")
        edges = stored(small.filter("x > m").select(F.col("x").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


