"""Namespace, domain and creator rollups.

The rollups read the described-table history (every attribute or number
change of a registered table, paired with the other side). Per level, each
table ever seen under a group contributes the numbers of its last row that
carries the group, so a table that moved keeps its last numbers in the old
group too. A table counts toward ``table_counts`` when its last row under
the group that either enters (files > 0 and bytes > 0) or leaves (files = 0)
enters.

All three levels run in one pass: each history row is expanded into one row
per level. The first aggregation is keyed by (level, group, table) and
reuses the history's partitioning by table; only one row per table and
group reaches the second, partially aggregated, shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecensus.operators.scans import previous_by_key, running_by_key
from lakecensus.schemas import GROUP_NUMBERS, LEVELS, TABLE_NUMBERS

# Contribution columns and the group report columns they sum into.
CONTRIBUTION_COLUMNS = {
    "partition_counts": "partition_counts",
    "file_counts": "file_counts",
    "file_total_size": "file_total_size",
    "file_base_count": "file_base_counts",
    "file_base_size": "file_base_size",
}


def by_level(history: DataFrame, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """History rows expanded to (level, group_value), null groups left out."""
    pairs = F.array(*[F.struct(F.lit(lv).alias("level"), F.col(lv).alias("group_value")) for lv in levels])
    return (
        history.select("table_id", "seq", *TABLE_NUMBERS, F.explode(pairs).alias("g"))
        .select("table_id", "seq", *TABLE_NUMBERS, "g.level", "g.group_value")
        .filter(F.col("group_value").isNotNull())
    )


def _enters() -> F.Column:
    return (F.col("file_counts") > 0) & (F.col("file_total_size") > 0)


def _leaves() -> F.Column:
    return F.col("file_counts") == 0


def group_contributions(history: DataFrame, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Per (level, group_value, table_id): last numbers under the group, and ``active``."""
    turn = F.when(_enters() | _leaves(), F.struct(F.col("seq"), _enters().alias("enters")))
    return (
        by_level(history, levels)
        .groupBy("level", "group_value", "table_id")
        .agg(
            F.max_by(F.struct(*TABLE_NUMBERS), "seq").alias("n"),
            F.max(turn).alias("turn"),
        )
        .select(
            "level", "group_value", "table_id",
            F.coalesce(F.col("turn.enters"), F.lit(False)).alias("active"),
            *[F.col("n")[c].alias(c) for c in TABLE_NUMBERS],
        )
    )


def active_table_membership(contributions: DataFrame) -> DataFrame:
    return contributions.select("level", "group_value", "table_id", "active")


def rollup(contributions: DataFrame) -> DataFrame:
    """Six numbers per (level, group_value)."""
    return contributions.groupBy("level", "group_value").agg(
        F.count_if("active").alias("table_counts"),
        *[F.sum(src).cast("bigint").alias(dst) for src, dst in CONTRIBUTION_COLUMNS.items()],
    )


def group_assets(history: DataFrame, level: str) -> DataFrame:
    """One level's report: key column named after the level, six numbers."""
    return rollup(group_contributions(history, (level,))).select(
        F.col("group_value").alias(level), *GROUP_NUMBERS
    )


def group_assets_all_levels(history: DataFrame) -> DataFrame:
    return rollup(group_contributions(history)).select("level", "group_value", *GROUP_NUMBERS)


def group_assets_current_owner(tables: DataFrame, level: str) -> DataFrame:
    """One level's totals with each table once, under its current group."""
    return (
        tables.filter(F.col(level).isNotNull())
        .groupBy(level)
        .agg(
            F.count_if(_enters()).alias("table_counts"),
            *[F.sum(src).cast("bigint").alias(dst) for src, dst in CONTRIBUTION_COLUMNS.items()],
        )
    )


def group_assets_history(history: DataFrame, boundaries: list[int] | None = None) -> DataFrame:
    """A group's six numbers after each described-table update under it.

    Each (level, group, table) row becomes its difference from the previous
    row of that table under the group, the active flag included; a running
    sum per group then gives the group's numbers at every seq. With
    ``boundaries`` every scan runs in seq chunks, so a group holding most
    tables, or a table holding most changes, spreads over many tasks.
    """
    member_key = ["level", "group_value", "table_id"]
    state = F.when(_enters(), F.lit(1)).when(_leaves(), F.lit(0))
    rows = by_level(history).select(*member_key, "seq", *TABLE_NUMBERS, state.alias("state"))
    cols = ["active", *TABLE_NUMBERS]
    if boundaries:
        flagged = running_by_key(rows, member_key, boundaries, lasts=["state"])
        flagged = flagged.select(*member_key, "seq", *TABLE_NUMBERS,
                                 F.coalesce(F.col("last_state"), F.lit(0)).alias("active"))
        with_prev = previous_by_key(flagged, member_key, boundaries, cols)
    else:
        member = Window.partitionBy(*member_key).orderBy("seq")
        flagged = rows.select(
            *member_key, "seq", *TABLE_NUMBERS,
            F.coalesce(F.last("state", ignorenulls=True).over(member.rowsBetween(Window.unboundedPreceding, 0)),
                       F.lit(0)).alias("active"),
        )
        with_prev = flagged.select("*", *[F.lag(c).over(member).alias(f"prev_{c}") for c in cols])
    deltas = with_prev.select(
        "level", "group_value", "seq",
        *[(F.col(c) - F.coalesce(F.col(f"prev_{c}"), F.lit(0))).alias(f"d_{c}") for c in cols],
    )
    sums = [f"d_{c}" for c in cols]
    if boundaries:
        scanned = running_by_key(deltas, ["level", "group_value"], boundaries, sums=sums)
    else:
        running = Window.partitionBy("level", "group_value").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
        scanned = deltas.select("*", *[F.sum(c).over(running).alias(f"run_{c}") for c in sums])
    return scanned.select(
        "level", "group_value", "seq",
        F.col("run_d_active").cast("bigint").alias("table_counts"),
        *[F.col(f"run_d_{src}").cast("bigint").alias(dst) for src, dst in CONTRIBUTION_COLUMNS.items()],
    )
