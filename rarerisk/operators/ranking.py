"""Running totals and positions in a total order without a single-task window.

A window ordered over a whole table (or over a key holding a third of it) runs
in one task. Instead the order is cut into ranges of about half a million rows: totals
per range are small, their prefix sums are a small window, and the fine running sums are
windows inside each range. More rows give more ranges, not longer ones.

Identical rows are collapsed to (key, count) first, so a hot key is one row;
``expand_copies`` turns counts back into rows in bounded-size pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarerisk.session import checkpoint

# Above this many copies a collapsed row is re-expanded in chunks that are
# shuffled apart, so one hot key does not produce all its rows in one task.
COPY_CHUNK = 65536
ROWS_A_RANGE = 500_000


def ranges_for(rows: int) -> int:
    """Ranges that an order over ``rows`` rows is cut into."""
    return max(1, -(-rows // ROWS_A_RANGE))


def quantile_buckets(df: DataFrame, partition_cols: list[str], order_col: str,
                     n_buckets: int, accuracy: int = 10000) -> DataFrame:
    """``df`` with ``_bucket``: an equal-frequency range of ``order_col`` within
    each partition, monotone in the order (equal values share a bucket).

    Cut points come from one ``percentile_approx`` pass; the cut table has
    n_buckets values per partition key.
    """
    if n_buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    fractions = [i / n_buckets for i in range(1, n_buckets)]
    if not partition_cols:
        # One list of n_buckets - 1 cut points: a literal, no join needed.
        cuts = df.agg(F.percentile_approx(order_col, fractions, accuracy).alias("q")).first()["q"] or []
        literal = F.array(*[F.lit(c) for c in sorted(set(cuts))])
        return df.withColumn("_bucket", F.size(F.filter(literal, lambda c: c < F.col(order_col))))
    cuts = df.groupBy(*partition_cols).agg(
        F.percentile_approx(order_col, fractions, accuracy).alias("_cuts"))
    return df.join(cuts, partition_cols).withColumn(
        "_bucket", F.size(F.filter("_cuts", lambda c: c < F.col(order_col)))).drop("_cuts")


def running_totals(df: DataFrame, partition_cols: list[str], order_cols: list[str],
                   value_cols: list[str], bucket: Column | None = None) -> DataFrame:
    """Add ``<v>_before`` for each value column: the sum of ``v`` over rows of the
    same partition that come strictly earlier in ``order_cols`` order.

    Rows should be distinct in (partition, order). ``bucket`` must be monotone in
    the order; when absent, the rows are dealt over ranges of the whole order and stored.
    """
    if bucket is None:
        held = checkpoint(df)
        ranges = max(ranges_for(held.count()), df.sparkSession.sparkContext.defaultParallelism)
        by_range = held.repartitionByRange(ranges, *partition_cols, *order_cols)
        bucketed = checkpoint(by_range.withColumn("_bucket", F.spark_partition_id()))
    else:
        bucketed = df.withColumn("_bucket", bucket)
    keys = partition_cols + ["_bucket"]
    totals = bucketed.groupBy(*keys).agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    w_buckets = Window.partitionBy(*partition_cols).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *[
        F.coalesce(F.sum(f"_t_{v}").over(w_buckets), F.lit(0)).alias(f"_o_{v}") for v in value_cols])
    w_rows = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    with_offsets = bucketed.join(offsets, keys)
    return with_offsets.select(
        *[c for c in bucketed.columns if c != "_bucket"],
        *[(F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(w_rows), F.lit(0))).alias(f"{v}_before")
          for v in value_cols],
    )


def expand_copies(df: DataFrame, count_col: str) -> DataFrame:
    """One row per unit of ``count_col`` (which is dropped), keeping other columns.

    Small counts expand in place. Large counts are first cut into chunks of at
    most COPY_CHUNK, the chunk rows are spread by a shuffle, and each chunk then
    expands in its own task, so no array or task grows with a hot key. Both
    branches read ``df``, so pass a materialised table.
    """
    others = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    small = df.where(n <= COPY_CHUNK).select(
        *others, F.explode(F.array_repeat(F.lit(True), n.cast("int"))).alias("_one"))
    big = (
        df.where(n > COPY_CHUNK)
        .select(*others, n.alias("_n"),
                F.explode(F.sequence(F.lit(0), ((n - 1) / COPY_CHUNK).cast("int"))).alias("_chunk"))
        .repartition(*[F.col(c) for c in others[:1]], F.col("_chunk"))
        .select(*others, F.explode(F.array_repeat(
            F.lit(True),
            F.least(F.lit(COPY_CHUNK), F.col("_n") - F.col("_chunk") * COPY_CHUNK).cast("int"))).alias("_one"))
    )
    return small.unionByName(big).drop("_one")
