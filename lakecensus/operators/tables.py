"""Table-level numbers and the join of table attributes with them.

A table's numbers at any moment are the sums over its partitions of their
latest values, so the table history is a running sum of each partition
change's difference from that partition's previous value. Attribute changes
and number changes of a table are merged into one ``seq``-ordered timeline
per table: a single window pass then yields both the number history and the
as-of join of each side with the other side's latest value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecensus.operators.partitions import MEASURES, PARTITION_KEY
from lakecensus.operators.scans import previous_by_key, running_by_key
from lakecensus.schemas import TABLE_ATTRIBUTES, TABLE_NUMBERS

ATTRIBUTE_FIELDS = ["table_name", "namespace", "domain", "creator"]


def _partition_deltas(history: DataFrame, boundaries: list[int] | None = None) -> DataFrame:
    """Each partition change as its difference from the partition's previous row."""
    live = (F.col("file_counts") != 0).cast("bigint")
    staged = history.select(*PARTITION_KEY, "seq", *MEASURES, live.alias("live"))
    cols = ["live", *MEASURES]
    if boundaries:
        with_prev = previous_by_key(staged, PARTITION_KEY, boundaries, cols)
    else:
        previous = Window.partitionBy(*PARTITION_KEY).orderBy("seq")
        with_prev = staged.select("*", *[F.lag(c).over(previous).alias(f"prev_{c}") for c in cols])
    names = {"live": "d_partition_counts", **{m: f"d_{m}" for m in MEASURES}}
    return with_prev.select(
        "table_id", "seq",
        *[(F.col(c) - F.coalesce(F.col(f"prev_{c}"), F.lit(0))).alias(names[c]) for c in cols],
    )


def table_timeline(history: DataFrame, table_changes: DataFrame, boundaries: list[int] | None = None) -> DataFrame:
    """Attribute and number changes of each table, with both sides carried forward.

    ``history`` is the partition history (one row per effective change);
    ``table_changes`` holds attribute rows. Output columns: table_id, seq,
    is_number, has_attrs, has_numbers, attrs (struct), and the five table
    numbers as of that seq. With ``boundaries`` (seq quantiles), a table's
    rows are scanned in chunks so a hot table spreads over many tasks.
    """
    zero = F.lit(0).cast("bigint")
    numbers = _partition_deltas(history, boundaries).select(
        "table_id", "seq", F.lit(True).alias("is_number"),
        F.lit(None).cast("struct<table_name:string,namespace:string,domain:string,creator:string>").alias("attrs"),
        F.lit(1).cast("bigint").alias("n_numbers"),
        *[F.col(f"d_{c}") for c in TABLE_NUMBERS],
    )
    attributes = table_changes.select(
        "table_id", "seq", F.lit(False).alias("is_number"),
        F.struct(*ATTRIBUTE_FIELDS).alias("attrs"),
        zero.alias("n_numbers"),
        *[zero.alias(f"d_{c}") for c in TABLE_NUMBERS],
    )
    merged = numbers.unionByName(attributes)
    sums = ["n_numbers", *[f"d_{c}" for c in TABLE_NUMBERS]]
    if boundaries:
        scanned = running_by_key(merged, "table_id", boundaries, sums, ["attrs"])
    else:
        running = Window.partitionBy("table_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
        scanned = merged.select(
            "*",
            *[F.sum(c).over(running).alias(f"run_{c}") for c in sums],
            F.last("attrs", ignorenulls=True).over(running).alias("last_attrs"),
        )
    return scanned.select(
        "table_id", "seq", "is_number",
        F.col("last_attrs").isNotNull().alias("has_attrs"),
        (F.col("run_n_numbers") > 0).alias("has_numbers"),
        F.col("last_attrs").alias("attrs"),
        *[F.col(f"run_d_{c}").cast("bigint").alias(c) for c in TABLE_NUMBERS],
    )


def table_counts_history(timeline: DataFrame) -> DataFrame:
    """A table's partition count and four measures after each partition change."""
    return timeline.filter("is_number").select("table_id", "seq", *TABLE_NUMBERS)


def table_assets_history(timeline: DataFrame) -> DataFrame:
    """Every attribute or number change, paired with the other side's value then."""
    return timeline.filter(F.col("has_attrs") & F.col("has_numbers")).select(
        "table_id", "seq", *[F.col("attrs")[c].alias(c) for c in ATTRIBUTE_FIELDS], *TABLE_NUMBERS
    )


def table_numbers(current_partitions: DataFrame) -> DataFrame:
    """Current five numbers per table, with the seq of its last effective change."""
    return current_partitions.groupBy("table_id").agg(
        F.count_if(F.col("file_counts") != 0).alias("partition_counts"),
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURES],
        F.max("last_seq").alias("last_seq"),
    )


def table_file_assets(numbers: DataFrame) -> DataFrame:
    return numbers.select("table_id", *MEASURES)


def table_partition_counts(numbers: DataFrame) -> DataFrame:
    return numbers.select("table_id", "partition_counts")


def latest_attributes(table_changes: DataFrame) -> DataFrame:
    """Each table's attribute row with the highest seq, a delete included."""
    last = F.max_by(F.struct("seq", "op", *ATTRIBUTE_FIELDS), "seq")
    return table_changes.groupBy("table_id").agg(last.alias("a")).select(
        "table_id", *[F.col("a")[c].alias(c) for c in ["seq", "op", *ATTRIBUTE_FIELDS]]
    )


def table_assets(table_changes: DataFrame, numbers: DataFrame) -> DataFrame:
    """Registered tables with effective commits: latest attributes and numbers."""
    attrs = latest_attributes(table_changes).withColumnRenamed("seq", "attr_seq")
    return attrs.join(numbers, "table_id", "inner").select(
        "table_id", *TABLE_ATTRIBUTES, *TABLE_NUMBERS,
        F.greatest("attr_seq", "last_seq").alias("seq"),
    )
