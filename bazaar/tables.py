"""Reading the marketplace table set from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.schemas import SCHEMAS

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table, with its declared column order. Parquet carries the types."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*SCHEMAS[name].fieldNames()) if name in SCHEMAS else df


class Tables:
    """Lazy accessor: `t.order_items` reads that table on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """The table set under `root`. Jobs read and render timestamps in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Tables(spark, root)
