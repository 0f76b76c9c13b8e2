"""The partition fold and the partition-level reports built on it.

State per (table_id, partition_desc) is (F, S, BF, BS): total files, total
bytes, base files and base bytes, all starting at 0 and changed in ``seq``
order by each effective commit change of n files and s bytes:

* retract: F -= n, S -= s (no floor); base cleared when the new F is 0.
* compact: F = max(0, F + n), S = max(0, S + s); base restarts at (n, max(0, s)).
* append:  F = max(0, F + n), S = max(0, S + s); base cleared when the new F
  is 0, else BF += n and BS = max(0, BS + s).

The fold is order-dependent but has an exact closed form over running
window aggregates, so it runs as a sort-based window per partition key
(spillable, no Python, no per-key lists):

1. P is the running sum of n, negative on a retract.
2. The floors applied so far add up to -min(0, M), where M is the running
   minimum of P over append and compact rows. Hence F = P - min(0, M); S
   is the same over s.
3. A row resets the base when it is a compaction or leaves F = 0; the
   running count of resets numbers the base epochs.
4. Within an epoch, BF is the running sum of the files a row adds to the
   base (a compaction's n, an append's n when F != 0, otherwise 0), and BS
   is that floored running sum over bytes: Q - min(0, running min of Q).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecensus.operators.scans import with_chunk

PARTITION_KEY = ["table_id", "partition_desc"]
MEASURES = ["file_counts", "file_total_size", "file_base_count", "file_base_size"]
SAVED_BASE = "struct<files:bigint,bytes:bigint>"


def partition_assets_history(effective: DataFrame, boundaries: list[int] | None = None) -> DataFrame:
    """A partition's four measures after each effective commit change.

    With ``boundaries`` (seq quantiles) every partition's changes are folded
    in seq chunks, so a partition holding a large share of all commits
    spreads over many tasks (see :func:`_chunked_fold`).
    """
    if boundaries:
        return _chunked_fold(effective, boundaries)
    return _fold(effective.withColumn("saved", F.lit(None).cast(SAVED_BASE)))


def _fold(rows: DataFrame) -> DataFrame:
    """The fold as plain windows. A row of kind 'saved' sets a partition's measures: its base is in ``saved``, null on changes."""
    running = Window.partitionBy(*PARTITION_KEY).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    retract = F.col("kind") == "retract"
    floorable = F.col("kind").isin("append", "compact")
    signed_n = F.when(retract, -F.col("n_files")).otherwise(F.col("n_files"))
    signed_s = F.when(retract, -F.col("n_bytes")).otherwise(F.col("n_bytes"))

    step1 = rows.select(
        *PARTITION_KEY, "seq", "kind", "n_files", "n_bytes", "saved",
        F.sum(signed_n).over(running).alias("p_files"),
        F.sum(signed_s).over(running).alias("p_bytes"),
    )
    step2 = step1.select(
        *PARTITION_KEY, "seq", "kind", "n_files", "n_bytes", "saved",
        (F.col("p_files") - F.least(F.lit(0), F.coalesce(F.min(F.when(floorable, F.col("p_files"))).over(running), F.lit(0))))
        .alias("file_counts"),
        (F.col("p_bytes") - F.least(F.lit(0), F.coalesce(F.min(F.when(floorable, F.col("p_bytes"))).over(running), F.lit(0))))
        .alias("file_total_size"),
    )
    compact = F.col("kind") == "compact"
    adds_to_base = compact | ((F.col("kind") == "append") & (F.col("file_counts") != 0))
    reset = compact | (F.col("file_counts") == 0) | F.col("saved").isNotNull()
    step3 = step2.select(
        *PARTITION_KEY, "seq", "file_counts", "file_total_size",
        F.sum(F.when(reset, 1).otherwise(0)).over(running).alias("epoch"),
        F.coalesce("saved.files", F.when(adds_to_base, F.col("n_files")), F.lit(0)).alias("base_n"),
        F.coalesce("saved.bytes", F.when(adds_to_base, F.col("n_bytes")), F.lit(0)).alias("base_s"),
    )
    in_epoch = Window.partitionBy(*PARTITION_KEY, "epoch").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    step4 = step3.select(
        *PARTITION_KEY, "seq", "file_counts", "file_total_size", "epoch",
        F.sum("base_n").over(in_epoch).alias("file_base_count"),
        F.sum("base_s").over(in_epoch).alias("q_bytes"),
    )
    min_q = F.min("q_bytes").over(in_epoch)
    return step4.select(
        *PARTITION_KEY, "seq", "file_counts", "file_total_size", "file_base_count",
        (F.col("q_bytes") - F.least(F.lit(0), min_q)).alias("file_base_size"),
    ).select(*[F.col(c).cast("bigint") if c in MEASURES else F.col(c) for c in PARTITION_KEY + ["seq"] + MEASURES])


def continue_partitions(saved: DataFrame, changes: DataFrame) -> DataFrame:
    """Saved partition measures after new effective changes, which apply in the order they landed.

    ``saved`` has the measures, ``n_applied`` (changes applied so far) and ``last_seq``
    of each partition; ``changes`` are effective changes with ``landed_at``. Only
    partitions with a change are returned; new ones start at 0.
    """
    order = lambda landed, seq: F.struct(landed.alias("landed_at"), seq.alias("seq")).alias("seq")
    # One struct for the partition: it also joins where the description is null.
    changes, saved = (df.withColumn("_partition", F.struct(*PARTITION_KEY)) for df in (changes, saved))
    begun = saved.join(changes.select("_partition"), "_partition", "left_semi").select(
        *PARTITION_KEY, order(F.lit(None).cast("timestamp"), F.col("last_seq")), F.lit("saved").alias("kind"),
        F.col("file_counts").alias("n_files"), F.col("file_total_size").alias("n_bytes"),
        F.struct(F.col("file_base_count").alias("files"), F.col("file_base_size").alias("bytes")).alias("saved"), "n_applied",
    )
    added = changes.select(
        *PARTITION_KEY, order(F.col("landed_at"), F.col("seq")), "kind", "n_files", "n_bytes",
        F.lit(None).cast(SAVED_BASE).alias("saved"), F.lit(1).cast("bigint").alias("n_applied"),
    )
    rows = begun.union(added)
    applied = rows.groupBy(F.struct(*PARTITION_KEY).alias("_partition")).agg(F.sum("n_applied").alias("n_applied"))
    now = partition_assets(_fold(rows)).withColumn("_partition", F.struct(*PARTITION_KEY))
    return now.join(applied, "_partition").select(*PARTITION_KEY, *MEASURES, "n_applied", F.col("last_seq.seq").alias("last_seq"))


def partition_assets(history: DataFrame) -> DataFrame:
    """Each partition's last state, with the seq of its last effective change."""
    last = F.max_by(F.struct(*MEASURES), "seq")
    return history.groupBy(*PARTITION_KEY).agg(last.alias("m"), F.max("seq").alias("last_seq")).select(
        *PARTITION_KEY, *[F.col("m")[c].alias(c) for c in MEASURES], "last_seq"
    )


def partition_total_assets(current: DataFrame) -> DataFrame:
    return current.select(*PARTITION_KEY, "file_counts", "file_total_size")


def partition_base_assets(current: DataFrame) -> DataFrame:
    return current.select(*PARTITION_KEY, "file_base_count", "file_base_size")


def partition_anomaly_audit(current: DataFrame) -> DataFrame:
    """Partitions with negative totals or a base above the totals."""
    negative = (F.col("file_counts") < 0) | (F.col("file_total_size") < 0)
    above = (F.col("file_base_count") > F.col("file_counts")) | (F.col("file_base_size") > F.col("file_total_size"))
    return current.select(
        *PARTITION_KEY, *MEASURES, negative.alias("negative"), above.alias("base_above_total")
    ).filter(F.col("negative") | F.col("base_above_total"))


def compaction_history(effective: DataFrame) -> DataFrame:
    """Compactions per partition, the last one, and effective changes since.

    Two aggregations that combine map-side, joined on the partition key: a
    partition with a large share of the changes is split by the adaptive
    skew-join handling rather than sorted in one task.
    """
    compact = F.col("kind") == "compact"
    # One struct for the partition: it also joins where the description is null.
    effective = effective.withColumn("_partition", F.struct(*PARTITION_KEY))
    per_partition = (
        effective.groupBy("_partition")
        .agg(F.count_if(compact).alias("n_compactions"), F.max(F.when(compact, F.col("seq"))).alias("last_compaction_seq"))
        .filter(F.col("n_compactions") > 0)
    )
    since = (
        effective.join(per_partition.select("_partition", "last_compaction_seq"), "_partition")
        .groupBy("_partition")
        .agg(F.count_if(F.col("seq") > F.col("last_compaction_seq")).alias("changes_since"))
    )
    return per_partition.join(since, "_partition").select(
        "_partition.*", "n_compactions", "last_compaction_seq", "changes_since"
    )


def top_partitions_by_base_files(current: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` partitions with the most base files.

    Ordering and limit plan as a top-k: each task keeps its best ``limit``
    rows and only those reach the final merge.
    """
    ranked = current.orderBy(F.col("file_base_count").desc(), "table_id", "partition_desc").limit(limit)
    rank = F.row_number().over(Window.orderBy(F.col("file_base_count").desc(), "table_id", "partition_desc"))
    return ranked.select(
        rank.cast("int").alias("rank"), *PARTITION_KEY, "file_base_count", "file_base_size", "file_counts"
    )


def file_actions_by_partition(additions_manifest: DataFrame) -> DataFrame:
    """Entries and bytes per partition and action over committed additions.

    Input: manifest rows of append and compact changes.
    """
    return additions_manifest.groupBy(*PARTITION_KEY, "action").agg(
        F.count(F.lit(1)).alias("n_entries"), F.sum("size").alias("bytes")
    )


def _signed(col: str) -> Column:
    return F.when(F.col("kind") == "retract", -F.col(col)).otherwise(F.col(col))


def _chunked_fold(effective: DataFrame, boundaries: list[int]) -> DataFrame:
    """The fold of :func:`partition_assets_history`, scanned in seq chunks.

    Every quantity of the closed form is a running sum, a running minimum, a
    count or a "value at the latest reset", and each combines across chunks:
    a chunk is summarised by its totals, its local minima and its last reset,
    the summaries (at most one per chunk and partition) are scanned per
    partition, and each row adds its chunk's prefix to its value within the
    chunk. The within-epoch minimum of the base bytes is a scan that restarts
    at each reset; across chunks it restarts at each chunk holding a reset,
    so the chunk minima are scanned per run of chunks between resets.
    """
    # One struct for the partition: it also joins where the description is null.
    key = ["_partition", "_chunk"]
    within = Window.partitionBy(*key).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("_partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    floorable = F.col("kind") != "retract"

    rows = (
        with_chunk(effective.select(F.struct(*PARTITION_KEY).alias("_partition"), "seq", "kind", "n_files", "n_bytes"), boundaries)
        .repartition(*key)
        .checkpoint(eager=True)
    )

    # Totals: running sum P and running minimum M of P over additions.
    local = rows.select(
        "*",
        F.sum(_signed("n_files")).over(within).alias("pw_n"),
        F.sum(_signed("n_bytes")).over(within).alias("pw_s"),
    ).select(
        "*",
        F.min(F.when(floorable, F.col("pw_n"))).over(within).alias("mw_n"),
        F.min(F.when(floorable, F.col("pw_s"))).over(within).alias("mw_s"),
    )
    totals = local.groupBy(*key).agg(
        F.sum(_signed("n_files")).alias("t_n"),
        F.sum(_signed("n_bytes")).alias("t_s"),
        F.min(F.when(floorable, F.col("pw_n"))).alias("ml_n"),
        F.min(F.when(floorable, F.col("pw_s"))).alias("ml_s"),
    )
    totals = totals.select(
        "*",
        F.coalesce(F.sum("t_n").over(before), F.lit(0)).alias("pp_n"),
        F.coalesce(F.sum("t_s").over(before), F.lit(0)).alias("pp_s"),
    ).select(
        *key, "pp_n", "pp_s",
        F.min(F.col("pp_n") + F.col("ml_n")).over(before).alias("mp_n"),
        F.min(F.col("pp_s") + F.col("ml_s")).over(before).alias("mp_s"),
    )

    def floored(p, pp, mp, mw):
        total = F.col(pp) + F.col(p)
        lowest = F.least(F.col(mp), F.col(pp) + F.col(mw))
        return total - F.least(F.lit(0), F.coalesce(lowest, F.lit(0)))

    compact = F.col("kind") == "compact"
    counted = local.join(totals, key).select(
        *key, "seq", "kind", "n_files", "n_bytes",
        floored("pw_n", "pp_n", "mp_n", "mw_n").alias("file_counts"),
        floored("pw_s", "pp_s", "mp_s", "mw_s").alias("file_total_size"),
    )
    adds_to_base = compact | ((F.col("kind") == "append") & (F.col("file_counts") != 0))
    counted = counted.select(
        *key, "seq", "file_counts", "file_total_size",
        (compact | (F.col("file_counts") == 0)).alias("reset"),
        F.when(adds_to_base, F.col("n_files")).otherwise(F.lit(0)).alias("base_n"),
        F.when(adds_to_base, F.col("n_bytes")).otherwise(F.lit(0)).alias("base_s"),
    ).checkpoint(eager=True)

    # Base: sums since the latest reset, and the floored byte sum.
    staged = counted.select(
        "*",
        F.sum("base_n").over(within).alias("cw_n"),
        F.sum("base_s").over(within).alias("cw_s"),
        F.sum(F.col("reset").cast("int")).over(within).alias("lr"),
    )
    staged = staged.select(
        "*",
        F.last(F.when(F.col("reset"), F.col("cw_n") - F.col("base_n")), ignorenulls=True).over(within).alias("ls_n"),
        F.last(F.when(F.col("reset"), F.col("cw_s") - F.col("base_s")), ignorenulls=True).over(within).alias("ls_s"),
        F.min("cw_s").over(
            Window.partitionBy(*key, "lr").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
        ).alias("mseg_s"),
    )
    chunks = staged.groupBy(*key).agg(
        F.sum("base_n").alias("tb_n"),
        F.sum("base_s").alias("tb_s"),
        F.max("lr").alias("n_resets"),
        F.max(F.when(F.col("reset"), F.struct("seq", (F.col("cw_n") - F.col("base_n")).alias("sn"),
                                                (F.col("cw_s") - F.col("base_s")).alias("ss")))).alias("last_reset"),
        F.max(F.struct(F.col("lr"), (-F.col("cw_s")).alias("neg"))).alias("after_last"),
    )
    chunks = chunks.select(
        "*",
        F.coalesce(F.sum("tb_n").over(before), F.lit(0)).alias("ppb_n"),
        F.coalesce(F.sum("tb_s").over(before), F.lit(0)).alias("ppb_s"),
        F.sum((F.col("n_resets") > 0).cast("int")).over(
            Window.partitionBy("_partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, 0)
        ).alias("seg"),
    ).select(
        "*",
        (F.col("ppb_n") + F.col("last_reset.sn")).alias("start_n_here"),
        (F.col("ppb_s") + F.col("last_reset.ss")).alias("start_s_here"),
        (F.col("ppb_s") - F.col("after_last.neg")).alias("a_global"),
    ).select(
        "*",
        F.min("a_global").over(
            Window.partitionBy("_partition", "seg").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, 0)
        ).alias("segmin"),
    )
    prefix = chunks.select(
        *key, "ppb_n", "ppb_s",
        F.coalesce(F.last("start_n_here", ignorenulls=True).over(before), F.lit(0)).alias("start_n_before"),
        F.coalesce(F.last("start_s_here", ignorenulls=True).over(before), F.lit(0)).alias("start_s_before"),
        F.lag("segmin").over(Window.partitionBy("_partition").orderBy("_chunk")).alias("carry"),
    )
    joined = staged.join(prefix, key)
    in_chunk_reset = F.col("lr") > 0
    start_n = F.when(in_chunk_reset, F.col("ppb_n") + F.col("ls_n")).otherwise(F.col("start_n_before"))
    start_s = F.when(in_chunk_reset, F.col("ppb_s") + F.col("ls_s")).otherwise(F.col("start_s_before"))
    lowest = F.when(in_chunk_reset, F.col("ppb_s") + F.col("mseg_s")).otherwise(
        F.least(F.col("carry"), F.col("ppb_s") + F.col("mseg_s"))
    )
    q = F.col("ppb_s") + F.col("cw_s") - start_s
    return joined.select(
        "_partition.*", "seq",
        F.col("file_counts").cast("bigint").alias("file_counts"),
        F.col("file_total_size").cast("bigint").alias("file_total_size"),
        (F.col("ppb_n") + F.col("cw_n") - start_n).cast("bigint").alias("file_base_count"),
        (q - F.least(F.lit(0), lowest - start_s)).cast("bigint").alias("file_base_size"),
    )
