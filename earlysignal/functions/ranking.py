"""Running totals within groups without sending a whole group to one task.

A window ``partitionBy(group).orderBy(x)`` runs each group in a single task,
which stalls when one group holds a large share of the rows. Here each group
is cut into order-preserving buckets; running totals are computed within a
bucket, and the totals of earlier buckets (a table of groups x buckets rows)
are added back as offsets. Results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_BUCKETS = 256


def _join_small(df: DataFrame, small: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left join on ``cols`` (NULL matching NULL) to a table of one row per ``cols``.

    The small side holds at most groups x (2 x buckets + 1) rows. Spark
    broadcasts it when its measured size allows, and otherwise joins by
    shuffling and splits a hot group over several tasks.
    """
    right = small
    for c in cols:
        right = right.withColumnRenamed(c, f"_k_{c}")
    cond = F.lit(True)
    for c in cols:
        cond = cond & df[c].eqNullSafe(right[f"_k_{c}"])
    out = df.join(right, cond, "left")
    return out.drop(*[f"_k_{c}" for c in cols])


def add_order_buckets(
    df: DataFrame, group_cols: Sequence[str], order_col: str, n_buckets: int = DEFAULT_BUCKETS,
    bucket_name: str = "_bucket",
) -> DataFrame:
    """Add a bucket number that never decreases as ``order_col`` grows within a group.

    Bucket edges are approximate quantiles of ``order_col`` per group, so
    buckets hold similar row counts even when values cluster. Equal values
    always share a bucket.
    """
    g = list(group_cols)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    edges = df.groupBy(*g).agg(F.percentile_approx(order_col, probs, 10_000).alias("_edges"))
    if g:
        out = _join_small(df, edges, g)
    else:
        # a single row of edges: broadcast it to every task
        out = df.withColumn("_one", F.lit(1)).join(F.broadcast(edges.withColumn("_one", F.lit(1))), "_one", "left")
        out = out.drop("_one")
    x = F.col(order_col)
    # Values equal to an edge get a bucket of their own, so a heavily tied
    # value never shares a bucket with its neighbours.
    below = F.size(F.filter("_edges", lambda e: e < x))
    bucket = F.lit(2) * below + F.when(F.array_contains("_edges", x), F.lit(1)).otherwise(F.lit(0))
    return out.withColumn(bucket_name, F.coalesce(bucket, F.lit(0))).drop("_edges")


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    bucket_col: str | None = None,
    n_buckets: int = DEFAULT_BUCKETS,
    prefix: str = "before_",
) -> DataFrame:
    """Add ``{prefix}{v}`` = sum of ``v`` over the rows of the same group that sort before this row.

    The order over ``order_cols`` (ascending) must be unique within a group.
    ``bucket_col``, when given, must already be an order-preserving bucket of
    the rows; otherwise buckets are built from the first order column.
    """
    g = list(group_cols)
    if bucket_col is None:
        df = add_order_buckets(df, g, order_cols[0], n_buckets)
        bucket_col = "_bucket"
        drop_bucket = True
    else:
        drop_bucket = False
    within = Window.partitionBy(*g, bucket_col).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    for v in value_cols:
        df = df.withColumn(f"_in_{v}", F.coalesce(F.sum(v).over(within), F.lit(0)))
    totals = df.groupBy(*g, bucket_col).agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    earlier = Window.partitionBy(*g).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *g, bucket_col, *[F.coalesce(F.sum(f"_tot_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}") for v in value_cols]
    )
    out = _join_small(df, offsets, g + [bucket_col])
    for v in value_cols:
        out = out.withColumn(f"{prefix}{v}", F.col(f"_off_{v}") + F.col(f"_in_{v}")).drop(f"_off_{v}", f"_in_{v}")
    if drop_bucket:
        out = out.drop(bucket_col)
    return out
