"""Snapshots laid out for searches: looking up few values reads few row groups."""

import pytest
from pyspark.sql import functions as F

from bazaar.sources.snapshots import write_searchable

ROWS = 200_000


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("searches") / "members")
    members = spark.range(ROWS).select("id", F.sha1(F.col("id").cast("string")).alias("email")).orderBy("email")
    write_searchable(members, path, ("id", "email"), **{"parquet.block.size": str(256 * 1024)})
    return spark.read.parquet(path)


def rows_read(df) -> int:
    """Rows that the scan of an executed query took from its files."""
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("column", ["id", "email"])
def test_lookup_of_few_values_skips_most_rows(spark, stored, column):
    wanted = [row[column] for row in stored.filter("id BETWEEN 5000 AND 5004").collect()]
    found = stored.filter(F.col(column).isin(wanted))
    assert sorted(row.id for row in found.collect()) == list(range(5000, 5005))
    assert 0 < rows_read(found) < ROWS / 4
    absent = stored.filter(F.col(column) == (F.lit(-1) if column == "id" else F.lit("nobody")))
    assert absent.collect() == [] and rows_read(absent) < ROWS / 4
    assert stored.count() == ROWS
