"""What tables held over time: byte-hours per day and domain, and where each table's size is heading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecensus.operators.scans import previous_by_key, running_by_key

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR


def held_spans(history: DataFrame, times: DataFrame, since: int, boundaries: list[int] | None = None) -> tuple[DataFrame, int]:
    """``(table_id, domain, size, start, end, last)`` for each change of a table, and the latest start of all.

    ``history`` has a table's domain and size after each change, ``times (seq, ts_ms)`` the
    time of each change of the feed, and ``since`` the snapshot's time in microseconds. A change
    holds from the latest time seen in its table up to it, so a late or missing
    clock never makes time run backwards, until the table's next change; the ``last`` one holds until
    the latest start of any table.

    With ``boundaries`` (seq quantiles) each table is scanned in chunks, so a hot table spreads over many tasks.
    """
    own = F.greatest(F.lit(since), F.coalesce(F.col("ts_ms") * 1000, F.lit(since)))
    timed = history.join(times, "seq", "left").select("table_id", "seq", "domain", F.col("file_total_size").alias("size"), (-own).alias("back"))
    timed = running_by_key(timed, "table_id", boundaries or [], mins=["back"])
    held = timed.select("table_id", "seq", F.struct("domain", "size", (-F.col("min_back")).alias("start")).alias("held")).checkpoint()

    # What a change ends is what the change before it had begun.
    ended = previous_by_key(held, ["table_id"], boundaries or [], ["held"]).where("prev_held is not null")
    last = held.groupBy("table_id").agg(F.max_by("held", "seq").alias("held"))
    end = held.agg(F.max("held.start")).first()[0] or since
    spans = ended.select("table_id", "prev_held.*", F.col("held.start").alias("end"), F.lit(False).alias("last"))
    return spans.union(last.select("table_id", "held.*", F.lit(end), F.lit(True))), end


def storage_chargeback(history: DataFrame, times: DataFrame, since: int, boundaries: list[int] | None = None) -> DataFrame:
    """``(day, domain, byte_hours, n_tables)`` for every UTC day and domain that held a table.

    Takes what :func:`held_spans` takes. A table that moves is charged to its new
    domain from then on. Null is a domain of its own.
    """
    spans = held_spans(history, times, since, boundaries)[0].where("start < end")
    first, final = F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY)
    daily = spans.select("*", F.explode(F.sequence(first, final)).alias("day"))
    within = F.least("end", (F.col("day") + 1) * DAY) - F.greatest("start", F.col("day") * DAY)
    # Whole numbers add up to the same total in any order; they are too large for a long.
    used = F.sum(F.col("size").cast("decimal(20,0)") * within.cast("decimal(12,0)"))
    per_table = daily.groupBy("day", "domain", "table_id").agg(used.alias("used"))
    return per_table.groupBy("day", "domain").agg(
        (F.sum("used").cast("double") / HOUR).alias("byte_hours"), F.count(F.lit(1)).alias("n_tables")
    ).withColumn("day", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")))


def storage_forecast(history: DataFrame, times: DataFrame, since: int, boundaries: list[int] | None = None, ahead: int = 30) -> DataFrame:
    """Each table's growth in bytes per day, and its size ``ahead`` days after the last day.

    Takes what :func:`held_spans` takes. A table has one size per UTC day, its last one, from
    its first day to the latest day of any table. A least-squares line goes
    through all of them. A size that holds for many days enters the sums once,
    with the number and the sum of its days, so no row per day is made.
    """
    spans, end = held_spans(history, times, since, boundaries)
    today = end // DAY
    first = F.floor(F.col("start") / DAY)
    # The day of a table's next change belongs to that change.
    after = F.when(F.col("last"), F.lit(today + 1)).otherwise(F.floor(F.col("end") / DAY))
    days = after - F.col("first")
    # Days count back from the last one; whole numbers keep the sums exact.
    places = (F.col("first") + after - 1 - 2 * today) * days
    exact = lambda n: n.cast("decimal(19,0)")
    fitted = spans.withColumn("first", first).groupBy("table_id").agg(
        F.max(F.when(F.col("last"), F.struct("domain", "size"))).alias("now"),
        (F.lit(today + 1) - F.min("first")).alias("n_days"),
        F.sum(exact(F.col("size")) * exact(days)).alias("total"),
        F.sum(exact(F.col("size")) * exact(places)).alias("weighted"),
    )
    n = F.col("n_days").cast("double")
    # Twice each day's distance from the middle day, times its size.
    turned = (F.col("weighted") + F.col("total") * exact(F.col("n_days") - 1)).cast("double")
    growth = F.when(F.col("n_days") > 1, 6 * turned / (n * (n * n - 1))).otherwise(F.lit(0.0))
    line = F.col("total").cast("double") / n + F.col("daily_growth") * ((n - 1) / 2 + ahead)
    return fitted.withColumn("daily_growth", growth).select(
        "table_id", "now.domain", "n_days", F.col("now.size").alias("last_bytes"), "daily_growth", F.greatest(line, F.lit(0.0)).alias("forecast_bytes")
    )
