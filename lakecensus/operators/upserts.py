"""Upserts of the four reports onto the reports a previous run left.

The table report keeps the stored attributes of a known table and takes
its new numbers; the group reports replace all six numbers of a known key.
New keys are inserted and no row is deleted. Each upsert is one keyed join
of the prior report with the new rows, so re-running it on the same inputs
gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecensus.schemas import GROUP_NUMBERS, TABLE_ATTRIBUTES, TABLE_NUMBERS


def new_table_rows(described_history: DataFrame) -> DataFrame:
    """Per table: attributes of its first history row, numbers of its last."""
    first = F.min_by(F.struct(*TABLE_ATTRIBUTES), "seq")
    last = F.max_by(F.struct(*TABLE_NUMBERS), "seq")
    return described_history.groupBy("table_id").agg(first.alias("a"), last.alias("n")).select(
        "table_id", *[F.col("a")[c].alias(c) for c in TABLE_ATTRIBUTES], *[F.col("n")[c].alias(c) for c in TABLE_NUMBERS]
    )


def upsert_table_assets(prior: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Known tables keep their attributes and take new numbers; new tables are added."""
    old = prior.select(
        "table_id", *[F.col(c).alias(f"old_{c}") for c in TABLE_ATTRIBUTES + TABLE_NUMBERS], F.lit(True).alias("known")
    )
    new = new_rows.select("table_id", *TABLE_ATTRIBUTES, *TABLE_NUMBERS, F.lit(True).alias("fresh"))
    joined = old.join(new, "table_id", "full")
    known, fresh = F.col("known").isNotNull(), F.col("fresh").isNotNull()
    attrs = [F.when(known, F.col(f"old_{c}")).otherwise(F.col(c)).alias(c) for c in TABLE_ATTRIBUTES]
    numbers = [F.when(fresh, F.col(c)).otherwise(F.col(f"old_{c}")).alias(c) for c in TABLE_NUMBERS]
    return joined.select("table_id", *attrs, *numbers)


def upsert_group_assets(prior: DataFrame, new_rows: DataFrame, key: str) -> DataFrame:
    """All new rows, plus prior rows whose key has no new row.

    One full outer join on the key, so the new rows are computed once.
    """
    old = prior.select(key, *[F.col(c).alias(f"old_{c}") for c in GROUP_NUMBERS])
    new = new_rows.select(key, *GROUP_NUMBERS, F.lit(True).alias("fresh"))
    fresh = F.col("fresh").isNotNull()
    return old.join(new, key, "full").select(
        key, *[F.when(fresh, F.col(c)).otherwise(F.col(f"old_{c}")).alias(c) for c in GROUP_NUMBERS]
    )
