"""Document fingerprints by winnowing, in Spark's own column functions.

A text's words are hashed in runs of ``GRAM``; of each ``WINDOW`` successive
runs the one with the least hash is kept, the rightmost on ties, together
with its position. Any passage of ``GRAM + WINDOW - 1`` words that two texts
share therefore leaves at least one hash in both fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecensus.functions.ranges import range_index

GRAM = 5
WINDOW = 16  # a power of two
# A kept hash and its position share one number: 32 bits of hash above 31 bits
# that count down with the position, so that the least number is the least
# hash and, among equals, the rightmost.
POSITIONS = (1 << 31) - 1


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the array ``name`` of kept hashes and positions, packed as above, in text order.

    Texts of fewer than ``GRAM`` words count as one run; null texts and
    texts without words have an empty fingerprint.
    """
    words, grams = "_words", "_grams"

    def gram(i: Column) -> Column:
        run = F.xxhash64(*[F.get(words, i + j) for j in range(GRAM)])
        return F.shiftleft(F.shiftrightunsigned(run, 32), 31).bitwiseOR(F.lit(POSITIONS) - i)

    clean = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\f\r"))
    none = F.array().cast("array<bigint>")
    out = df.withColumn(words, F.when(clean != "", F.split(clean, r"\s+"))).withColumn(
        grams, F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - GRAM, F.lit(0))), gram)
    )
    # Texts that fill no more than one window keep their least run.
    out = out.withColumn(grams, F.when(F.size(grams) <= WINDOW, F.array(F.array_min(grams))).otherwise(F.col(grams)))
    # The least of 2, 4, 8 and at last WINDOW successive runs, each from the one before.
    span = 1
    while span < WINDOW:
        windows = F.greatest(F.size(grams) - span, F.lit(1))
        out = out.withColumn(grams, F.transform(F.sequence(F.lit(0), windows - 1), _least_of_two(grams, span)))
        span *= 2
    return out.withColumn(name, F.when(F.col(words).isNotNull(), F.array_distinct(grams)).otherwise(none)).drop(words, grams)


def _least_of_two(values: str, apart: int) -> Callable[[Column], Column]:
    return lambda i: F.least(F.get(values, i), F.get(values, i + apart))


def hashes(fingerprint: str) -> Column:
    """The distinct hashes of a fingerprint, without their positions."""
    return F.array_distinct(F.transform(fingerprint, lambda v: F.shiftright(v, 31)))


def positions(fingerprint: str) -> Column:
    """Where the kept runs begin, as word numbers from 0."""
    return F.transform(fingerprint, lambda v: F.lit(POSITIONS) - v.bitwiseAND(F.lit(POSITIONS)))


def likeness(a: str, b: str) -> Column:
    """Shared hashes over all hashes of two fingerprints; 1 if both are empty."""
    shared = F.size(F.array_intersect(hashes(a), hashes(b)))
    either = F.size(hashes(a)) + F.size(hashes(b)) - shared
    return F.when(either == 0, 1.0).otherwise(shared / F.greatest(either, F.lit(1)))


def with_next(df: DataFrame, key: str, columns: list[str], buckets: int) -> DataFrame:
    """``df`` with ``next_<c>``: the columns of the next row by descending ``key``; the first follows the last.

    Rows are dealt into ranges of ``key``, and the highest row of each range
    also goes to the range above it, whose lowest row it follows. Rows with
    equal keys are ordered by the hash of the first column; null keys come last.
    """
    probs = [i / buckets for i in range(1, buckets)] or [0.5]
    found = df.agg(F.percentile_approx(key, probs, 10_000).alias("tops"), F.max(key).alias("top")).first()
    tops = sorted({t for t in found["tops"] or [] if t != found["top"]})
    own = range_index(F.col(key), tops)
    above = F.when(F.col(key).eqNullSafe(F.lit(found["top"])), 0).when(range_index(F.col(key) + 1, tops) > own, own + 1)
    place = F.struct(own.alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(above.alias("range"), F.lit(True).alias("guest"))
    dealt = df.withColumn("_at", F.explode(F.filter(F.array(place, guest), lambda p: p["range"].isNotNull())))
    order = Window.partitionBy("_at.range").orderBy("_at.guest", F.col(key).desc_nulls_last(), F.xxhash64(columns[0]))
    return (
        dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
        .where("not _at.guest")
        .drop("_at")
    )
