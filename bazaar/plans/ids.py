"""Dense id assignment: new rows take max(id) + 1, + 2, ... in command order.

The numbering is a distributed rank over the new rows (see `global_positions`):
no single-task window, and the result does not depend on how the input was
partitioned, because the order key (the command `seq`) is unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.plans.ranking import global_positions


def current_max(df: DataFrame, col: str) -> int:
    """Largest value of an id column, 0 for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def assign_dense_ids(new_rows: DataFrame, order: list[Column], base: int, id_col: str = "id") -> DataFrame:
    """Number `new_rows` base + 1, base + 2, ... in `order` (which must end on a unique key)."""
    ranked = global_positions(new_rows, order, "_pos")
    return ranked.withColumn(id_col, (F.lit(base) + F.col("_pos")).cast("long")).drop("_pos")
