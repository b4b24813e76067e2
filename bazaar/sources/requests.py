"""The request log: raw application commands, deduplicated and split by action.

Each request carries a unique `seq`; a redelivered copy repeats a row exactly,
so keeping one row per seq is enough. The action filter runs first so that it
reaches the Parquet scan and the dedup shuffle only moves that action's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def requests_for(requests: DataFrame, actions: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    acts = [actions] if isinstance(actions, str) else list(actions)
    df = requests.filter(F.col("action").isin(acts))
    if columns is None:
        return df.dropDuplicates(["seq"])
    # Copies repeat the whole row, so a plain distinct over the needed columns keeps
    # one row per seq and aggregates by hash instead of by sort.
    return df.select(*dict.fromkeys(["seq", "ts", "action", *columns])).distinct()

