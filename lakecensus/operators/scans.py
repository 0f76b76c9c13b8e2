"""Running totals per key that stay parallel when one key is hot.

A window partitioned by key sorts each key's rows in one task, so a key
holding a large share of the rows becomes one long task. Running sums,
counts and "last non-null value" are associative, so each key's ``seq``
range is cut into chunks at boundaries taken from the whole ``seq``
distribution: every (key, chunk) is summarised by an aggregation that
combines map-side, the summaries are scanned per key (a key has at most as
many as there are chunks), and each row adds its chunk's prefix to its
running value within the chunk. No chunk holds more than about 1/n of all
rows, whatever the key skew, and the result equals the plain window exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecensus.functions.ranges import range_index

# Rows a chunk should hold before cutting a key's scan into chunks pays:
# below this, one task sorts a whole key comfortably.
ROWS_PER_CHUNK = 2_000_000


def seq_boundaries(seqs: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> list[int]:
    """Cut points of the ``seq`` column into chunks of about ``rows_per_chunk`` rows.

    A log that fits one chunk has none, so a small log is scanned per key as
    one piece. Two aggregates that combine map-side reach the driver: a row
    count, and one number per chunk.
    """
    chunks = -(-seqs.count() // rows_per_chunk)
    if chunks <= 1:
        return []
    probs = [i / chunks for i in range(1, chunks)]
    cuts = seqs.agg(F.percentile_approx("seq", probs, max(10_000, 4 * chunks)).alias("cuts")).first()["cuts"]
    return sorted(set(cuts or []))


def chunk_of(seq: Column, boundaries: list[int]) -> Column:
    """Index of the chunk holding ``seq``: the number of boundaries at or below it."""
    return range_index(seq + 1, boundaries)


def with_chunk(df: DataFrame, boundaries: list[int], order: str = "seq") -> DataFrame:
    """``df`` with ``_chunk``, generated rather than computed in place: the optimizer
    would otherwise repeat the lookup on tables joined by chunk, which have no such column."""
    return df.select("*", F.explode(F.array(chunk_of(F.col(order), boundaries))).alias("_chunk"))


def running_by_key(
    df: DataFrame,
    key: str | list[str],
    boundaries: list[int],
    sums: list[str] = (),
    lasts: list[str] = (),
    mins: list[str] = (),
    descending: bool = False,
    order: str = "seq",
) -> DataFrame:
    """Adds, per ``key`` in the order of column ``order`` and including the current row:
    ``run_<c>`` running sum of each column in ``sums``, ``last_<c>`` last
    non-null value of each column in ``lasts``, and ``min_<c>`` running
    minimum of each column in ``mins``. ``descending`` scans from the
    highest value down. Without ``boundaries`` each key is one window.
    """
    keys = [key] if isinstance(key, str) else list(key)
    by = F.col(order).desc() if descending else F.col(order)
    if not boundaries:
        whole = Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, 0)
        return df.select(
            "*",
            *[F.sum(c).over(whole).alias(f"run_{c}") for c in sums],
            *[F.last(c, ignorenulls=True).over(whole).alias(f"last_{c}") for c in lasts],
            *[F.min(c).over(whole).alias(f"min_{c}") for c in mins],
        )
    # The rows, partitioned by (key, chunk), are written once to the
    # checkpoint folder: the chunk summaries, the join with their prefixes
    # and the window within each chunk all read that partitioning, so the
    # input is computed once and the big side never shuffles again. The key
    # is one struct, which also joins where a part of it is null.
    chunked = (
        with_chunk(df.withColumn("_key", F.struct(*keys)), boundaries, order)
        .repartition("_key", "_chunk")
        .checkpoint(eager=True)
    )
    chunk_order = F.col("_chunk").desc() if descending else F.col("_chunk")
    summary = chunked.groupBy("_key", "_chunk").agg(
        *[F.sum(c).alias(f"_s_{c}") for c in sums],
        *[(F.min if descending else F.max)(
            F.when(F.col(c).isNotNull(), F.struct(F.col(order), F.col(c).alias("v")))).alias(f"_l_{c}")
          for c in lasts],
        *[F.min(c).alias(f"_m_{c}") for c in mins],
    )
    before = Window.partitionBy("_key").orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(
        "_key", "_chunk",
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_p_{c}") for c in sums],
        *[F.last(F.col(f"_l_{c}.v"), ignorenulls=True).over(before).alias(f"_pl_{c}") for c in lasts],
        *[F.min(f"_m_{c}").over(before).alias(f"_pm_{c}") for c in mins],
    )
    within = Window.partitionBy("_key", "_chunk").orderBy(by).rowsBetween(Window.unboundedPreceding, 0)
    joined = chunked.join(prefix, ["_key", "_chunk"])
    return joined.select(
        *df.columns,
        *[(F.col(f"_p_{c}") + F.sum(c).over(within)).alias(f"run_{c}") for c in sums],
        *[F.coalesce(F.last(c, ignorenulls=True).over(within), F.col(f"_pl_{c}")).alias(f"last_{c}") for c in lasts],
        *[F.least(F.col(f"_pm_{c}"), F.min(c).over(within)).alias(f"min_{c}") for c in mins],
    )


def previous_by_key(df: DataFrame, key: list[str], boundaries: list[int], cols: list[str]) -> DataFrame:
    """Adds ``prev_<c>``: the value of ``c`` on the key's previous row in seq order.

    Within a chunk it is the preceding row's value; for a chunk's first row
    it is the last row of the nearest earlier chunk of the key. Columns must
    not be null on rows (a null reads as "no previous row"). Without
    ``boundaries`` each key is one window.
    """
    if not boundaries:
        whole = Window.partitionBy(*key).orderBy("seq")
        return df.select("*", *[F.lag(c).over(whole).alias(f"prev_{c}") for c in cols])
    chunked = (
        with_chunk(df.withColumn("_key", F.struct(*key)), boundaries)
        .repartition("_key", "_chunk")
        .checkpoint(eager=True)
    )
    last_rows = chunked.groupBy("_key", "_chunk").agg(F.max(F.struct("seq", *cols)).alias("_last"))
    before = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = last_rows.select("_key", "_chunk", F.last("_last", ignorenulls=True).over(before).alias("_prev"))
    ordered = Window.partitionBy("_key", "_chunk").orderBy("seq")
    joined = chunked.join(prefix, ["_key", "_chunk"])
    return joined.select(
        *df.columns,
        *[F.coalesce(F.lag(c).over(ordered), F.col(f"_prev.{c}")).alias(f"prev_{c}") for c in cols],
    )
