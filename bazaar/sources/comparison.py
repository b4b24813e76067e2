"""What changed between two stored versions of the tables.

Rows are summed up by buckets of their key: how many there are, and the sum of their fingerprints, which
ignores their order. Buckets that agree hold the same rows and are not looked at again, so comparing two
versions with few changes costs one pass over each and little more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.integrity import CHECKED_TABLES, ROW_KEYS, key_text
from bazaar.sources.snapshots import publish_tables, read_version

BUCKETS = 65_536           # at least; large tables get more, so that a bucket stays small
ROWS_PER_BUCKET = 8
MOST_TO_BROADCAST = 2_000_000


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("_bucket")


def _print(*columns: str) -> Column:
    """A hash that tells null from every value."""
    return F.xxhash64(*[c for name in columns for c in (F.col(name), F.col(name).isNull())])


def differing_buckets(old: DataFrame, new: DataFrame, keys: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """`_bucket` of every group of keys whose rows aren't the same in both tables."""
    side = lambda df, sign: df.select(_bucket(keys, buckets), (_print(*old.columns).cast("decimal(38,0)") * sign).alias("prints"), F.lit(sign).alias("rows"))
    summed = side(old, -1).unionByName(side(new, 1)).groupBy("_bucket").agg(F.sum("prints").alias("prints"), F.sum("rows").alias("rows"))
    return summed.filter("prints <> 0 OR rows <> 0").select("_bucket")


def compare_tables(old: DataFrame, new: DataFrame, keys: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """key_text, change and changed_columns for every key whose rows differ between `old` and `new`.

    Equal rows cancel out one for one, with null equal to null. A key left over on both sides is 'changed',
    in the columns whose values differ among its left-over rows; otherwise it is 'removed' or 'added'.
    """
    columns = old.columns
    suspect = differing_buckets(old, new, keys, buckets).checkpoint()
    if suspect.count() <= MOST_TO_BROADCAST:
        suspect = F.broadcast(suspect)  # rows of buckets that agree then stay where they are
    within = lambda df, sign: (df.select(*columns, _bucket(keys, buckets)).join(suspect, "_bucket", "left_semi").drop("_bucket").withColumn("_side", F.lit(sign)))
    left = within(old, -1).unionByName(within(new, 1)).groupBy(*columns).agg(F.sum("_side").alias("_side")).filter("_side <> 0")
    differs = [F.when(F.min(_print(c)) != F.max(_print(c)), F.lit(c)) for c in sorted(columns)]
    change = F.when(F.max("_side") < 0, "removed").when(F.min("_side") > 0, "added").otherwise("changed")
    found = left.groupBy(*keys).agg(change.alias("change"), F.array_compact(F.array(*differs)).alias("differs"))
    return found.select(key_text(list(keys)).alias("key_text"), "change", F.when(F.col("change") == "changed", F.col("differs")).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def compare_versions(spark: SparkSession, root: str, old: str, new: str) -> DataFrame:
    """Compare two published versions below `root`, table by table, as they are stored."""
    out = None
    for name in CHECKED_TABLES:
        before, after = (read_version(spark, root, label, name) for label in (old, new))
        part = compare_tables(before, after, ROW_KEYS[name], max(BUCKETS, before.count() // ROWS_PER_BUCKET))
        part = part.select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def publish_comparison(spark: SparkSession, root: str, old: str, new: str, target: str | None = None) -> DataFrame:
    """Compare two versions and publish the report below `target`."""
    return publish_tables(spark, {"changes": compare_versions(spark, root, old, new)}, target)["changes"]
