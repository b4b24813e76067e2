"""Ranking helpers: top-n per entity, and positions in a total order without a single task.

`top_n` is for bounded per-entity lists (top 10, latest 20). Spark plans
`row_number() <= n` as a WindowGroupLimit on both sides of the shuffle, so a hot
entity ships at most n rows per map task.

`global_positions` / `positions_within` number *every* row. A window without a
partition key would run in one task, and a window per entity would put a hot
entity in one task. Instead the rows are range-partitioned by the full sort key,
so a hot entity spans many tasks; each partition's row count gives its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from bazaar.session import checkpoint_root

_POS_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
          position: str = "position") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= n)


def global_positions(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Add a 1-based LongType position in the total order `order` (which must end on a unique key)."""
    checkpoint_root(df.sparkSession)
    ranked = (df.orderBy(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              # Materialise once so that the counts and the rows see the same partitions.
              .checkpoint(eager=True))
    pid = F.shiftright(F.col("_mid"), _POS_BITS)
    counts = ranked.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so a global window and a broadcast are safe.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(pid, _POS_BITS)
    return (ranked.join(F.broadcast(offsets), pid == F.col("_pid"))
            .withColumn(position, (F.col("_off") + local + 1).cast("long"))
            .drop("_mid", "_pid", "_off"))


def positions_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                     position: str = "position") -> DataFrame:
    """1-based position per key group, for unbounded groups (no limit)."""
    ranked = global_positions(df, [*[F.col(k) for k in keys], *order], "_g")
    starts = ranked.groupBy(*keys).agg(F.min("_g").alias("_start"))
    return (ranked.join(starts, list(keys))
            .withColumn(position, F.col("_g") - F.col("_start") + 1)
            .drop("_g", "_start"))


def _slices(df: DataFrame, key: str, order: str) -> DataFrame:
    """Rows range-partitioned by (key, order), with `_pid` numbering the slices in that order.

    A hot key spans many slices, and (slice, key) is what the running values below are grouped by.
    """
    checkpoint_root(df.sparkSession)
    return (df.orderBy(key, order).withColumn("_pid", F.shiftright(F.monotonically_increasing_id(), _POS_BITS))
            # Materialise once so that every reader sees the same slices.
            .checkpoint(eager=True))


def _earlier_slices(key: str) -> WindowSpec:
    # One row per (slice, key): even a hot key has at most one per slice.
    return Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)


def running_totals(df: DataFrame, key: str, order: str, value: str, total_type: str = "long") -> DataFrame:
    """Add `_prefix`: the sum of `value` (NULL counts as 0) over the key's rows up to this one in `order`.

    Sums that may exceed 64 bits need a wider `total_type`.
    """
    ranked = _slices(df, key, order)
    amount = F.col(value).cast(total_type)
    own = Window.partitionBy("_pid", key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = (ranked.groupBy("_pid", key).agg(F.sum(amount).alias("_total"))
              .select("_pid", key, F.coalesce(F.sum("_total").over(_earlier_slices(key)), F.lit(0)).alias("_before")))
    return (ranked.withColumn("_own", F.coalesce(F.sum(amount).over(own), F.lit(0))).join(before, ["_pid", key])
            .withColumn("_prefix", (F.col("_before") + F.col("_own")).cast(total_type))
            .select(*df.columns, "_prefix"))


def running_last(df: DataFrame, key: str, order: str, cols: Sequence[str], with_current: bool = True) -> DataFrame:
    """Replace each of `cols` by the key's last non-null value up to this row in `order`.

    Without `with_current`, only rows before this one count.
    """
    ranked = _slices(df, key, order)
    own = (Window.partitionBy("_pid", key).orderBy(order)
           .rowsBetween(Window.unboundedPreceding, Window.currentRow if with_current else -1))
    ends = ranked.groupBy("_pid", key).agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_s_{c}")
                                             for c in cols])
    before = ends.select("_pid", key, *[F.last(f"_s_{c}", ignorenulls=True).over(_earlier_slices(key)).alias(f"_e_{c}")
                                        for c in cols])
    filled = ranked.select("*", *[F.last(c, ignorenulls=True).over(own).alias(f"_f_{c}") for c in cols])
    return filled.join(before, ["_pid", key]).select(*[
        F.coalesce(f"_f_{c}", f"_e_{c}").alias(c) if c in cols else F.col(c) for c in df.columns])
