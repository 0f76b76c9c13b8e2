"""Near-duplicate documents by circulant MinHash.

A document is the set of its word shingles. One permutation gives each
shingle a place on a circle of ``SLOTS`` slots; a second one gives the slots
their values. Signature coordinate ``k`` is the least value ``k`` slots
further on, so two permutations and a shift serve for all coordinates, and a
shingle's values lie side by side in memory.

Documents that agree in a band of coordinates are candidates; shingle sets
in full decide. Equal sets are one node from the start. Each node is first
compared with a few that stand for its buckets, so that a large group of copies
costs a few comparisons per node. Nodes of one bucket that are in different
components after that are compared by what sets them apart from a typical node of
the bucket: only nodes that share enough of it can be alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecensus.llm.batches import with_computed
from lakecensus.llm.components import components
from lakecensus.llm.prefilter import maybe_in
from lakecensus.session import new_work_dir

SLOTS = 1 << 20
BANDS, ROWS = 42, 6  # at a similarity of 0.8, three in a million pairs share no band
SEED = 20_011


@dataclass(frozen=True)
class Likeness:
    """Shingles of ``words`` words; documents are linked from ``percent`` shared over all shingles."""

    words: int = 5
    percent: int = 80


class Signer:
    """Shingle sets and signatures for one shingle length."""

    def __init__(self, words: int):
        rng = np.random.default_rng(SEED)
        self.words = words
        self.odd = rng.integers(1, 1 << 63, words, np.uint64) * np.uint64(2) + np.uint64(1)
        self.mix = rng.integers(1, 1 << 63, 2 + ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
        values = rng.permutation(SLOTS).astype(np.int32)
        around = np.concatenate([values, values[:BANDS * ROWS]])
        self.values = np.lib.stride_tricks.sliding_window_view(around, BANDS * ROWS)

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle, one without words none."""
        # Splitting bytes parts at ASCII white space only, and lower() changes A-Z only.
        words = (text or "").encode().lower().split()
        if not words:
            return np.empty(0, np.uint64)
        hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        n = max(1, len(words) - self.words + 1)
        out = np.full(n, min(len(words), self.words), np.uint64)
        for i, factor in enumerate(self.odd[:len(words)]):
            out += hashed[i:i + n] * factor
        return np.unique(out)

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        """One bucket number per band."""
        places = (((shingles ^ (shingles >> np.uint64(32))) * self.mix[0]) >> np.uint64(44)).astype(np.int64)
        least = self.values[places[:4096]].min(axis=0)
        for i in range(4096, len(places), 4096):
            np.minimum(least, self.values[places[i:i + 4096]].min(axis=0), out=least)
        rows = least.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)
        mixed = (rows * self.mix[2:]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * self.mix[1]
        return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def node_of(shingles: np.ndarray) -> int | None:
    """The number of a shingle set: equal sets share it."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())))) if len(shingles) else None


def find_components(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept, text_hash)`` for each row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest doc_id that links lead to, its own
    included; ``kept`` marks the rows that have it. ``text_hash``, the text's
    ``xxhash64``, tells rows that repeat a doc_id apart. Documents without words
    are linked with nothing. Rows that repeat a doc_id stay; rows without
    doc_id never stand for a component that has one, and get a null
    component if it has none.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")

    def sign():
        signer = Signer(like.words)

        def run(texts: list[str | None]) -> tuple[list, list, list]:
            sets = list(map(signer.shingles, texts))
            return list(map(node_of, sets)), list(map(len, sets)), [signer.bands(s) if len(s) else [] for s in sets]

        return run

    folder = new_work_dir(spark, "near-copies")

    # Written tables have a known size, so that Spark broadcasts small ones rather than shuffling what they join.
    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    copy = F.xxhash64("text")
    signed = stored(with_computed(docs.withColumn("copy", copy), ["text"], "node long, n long, bands array<long>", sign, keep_inputs=False), "signed")
    known = signed.where("node is not null").groupBy("node")
    buckets = known.agg(F.first("bands").alias("bands")).select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("bucket")
    members = stored(buckets.join(shared, "bucket", "left_semi"), "members")

    # Shingle sets of the nodes that have company, each from one of the rows with its text.
    places = known.agg(F.min(F.struct("copy", "doc_id")).alias("at")).join(members, "node", "left_semi")
    places = stored(places, "places")
    at = (copy == F.col("at.copy")) & docs["doc_id"].eqNullSafe(F.col("at.doc_id"))
    texts = maybe_in(docs, copy, places.select("at.copy")).join(places, at).select("node", "text")
    sets = with_computed(texts, ["text"], "n long, shingles array<long>", lambda: _sets(Signer(like.words)), keep_inputs=False)
    sets = stored(sets.dropDuplicates(["node"]), "sets")

    # First, each node and two of those that lead its buckets.
    leads = members.groupBy("bucket").agg(F.min("node").alias("hub"))
    pairs = members.join(leads, "bucket").groupBy("node").agg(F.array(F.min("hub"), F.max("hub")).alias("hubs"))
    pairs = stored(_ordered(pairs.select("node", F.explode("hubs").alias("other"))), "first-pairs")
    links = stored(_alike(pairs, sets, like), "links")
    roots = components(links)

    # Then the members of buckets that still hold several components: each and the most typical node of its buckets.
    apart = stored(_apart(_with_roots(members, roots)), "apart")
    figures = stored(_lone_shingles(sets.join(apart, "node", "left_semi")), "figures")
    rated = apart.join(figures, "node")
    typical = rated.groupBy("bucket").agg(F.min(F.struct(F.col("lone") / F.col("n"), "node", "root")).alias("hub"))
    pairs = rated.join(typical, "bucket").where("root != hub.root").groupBy("node").agg(F.min("hub").alias("hub"))
    pairs = stored(_ordered(pairs.select("node", F.col("hub.node").alias("other"))), "typical-pairs")
    more = stored(_alike(pairs, sets, like), "more")
    links = links.union(more)
    roots = components(links)

    # Last, all that are still apart and could be alike.
    rated = _with_roots(apart.drop("root"), roots).join(figures, "node")
    least = rated.groupBy("bucket").agg(F.min("n").alias("least"))
    able = F.col("n") - F.col("lone")
    rated = rated.join(least, "bucket").where(able * 100 >= F.greatest("n", F.col("least") + F.col("lone")) * like.percent).drop("least")
    left = stored(_apart(rated), "left")
    spokes = stored(_spokes(left, sets, like), "spokes")
    links = links.union(stored(spokes.where("alike").select(F.col("node").alias("a"), F.col("centre").alias("b")), "spoke-links"))
    roots = components(links)
    pairs = stored(_sharing_pairs(stored(_with_roots(spokes.drop("root"), roots), "rooted-spokes"), like), "last-pairs")
    last = stored(_alike(pairs, sets, like), "last")
    if not last.isEmpty():
        roots = components(links.union(last))

    linked = signed.select("doc_id", "n", "node", "copy").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = linked.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return linked.join(least, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"),
        F.col("copy").alias("text_hash"),
    )


def _sets(signer: Signer):
    def run(texts: list[str]) -> tuple[list, list]:
        sets = list(map(signer.shingles, texts))
        return list(map(len, sets)), [s.view(np.int64) for s in sets]

    return run


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)`` from ``(node, other)``."""
    return pairs.where("node != other").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    return members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _apart(members: DataFrame) -> DataFrame:
    """The members of buckets that hold several components."""
    mixed = members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("bucket")
    return members.join(mixed, "bucket", "left_semi")


def _lone_shingles(sets: DataFrame) -> DataFrame:
    """``(node, n, lone)``: how many of a node's ``n`` shingles no other of these nodes has.

    Two nodes share no lone shingle, which bounds how alike they can be.
    """
    owners = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("owners"))
    lone = owners.where("owners = 1").groupBy("node").agg(F.count(F.lit(1)).alias("lone"))
    return sets.select("node", "n").join(lone, "node", "left").fillna(0, ["lone"])


def _spokes(members: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """``(centre, node, root, slack, away, alike)``: how each node differs from the most typical nodes of its buckets.

    ``away`` holds the shingles that only one of node and centre has. Two sets are
    alike if ``(100 - percent) * (n + n_b)`` reaches ``100 + percent`` times
    the number of shingles in which they differ. ``slack`` is a node's share of
    that: what its size allows less what its way to the centre uses.
    """
    typical = members.groupBy("bucket").agg(F.min(F.struct(F.col("lone") / F.col("n"), "node")).alias("hub"))
    ways = members.join(typical, "bucket").select("node", "root", F.col("hub.node").alias("centre")).distinct()
    centres = sets.select(F.col("node").alias("centre"), F.col("n").alias("n_b"), F.col("shingles").alias("y")).join(ways, "centre", "left_semi")
    away = F.concat(F.array_except("shingles", "y"), F.array_except("y", "shingles"))
    met = ways.join(sets.join(ways, "node", "left_semi"), "node").join(centres, "centre").select("centre", "node", "root", "n", "n_b", away.alias("away"))
    slack = F.col("n") * (100 - like.percent) - F.size("away") * (100 + like.percent)
    alike = (F.col("node") != F.col("centre")) & (slack + F.col("n_b") * (100 - like.percent) >= 0)
    return met.select("centre", "node", "root", slack.alias("slack"), "away", alike.alias("alike"))


def _sharing_pairs(spokes: DataFrame, like: Likeness) -> DataFrame:
    """Pairs ``(a, b)`` of nodes around one centre, in different components, that may be alike.

    If the slacks of two nodes add up to nothing or more, both are alike with
    the centre, so they are in one component. All others must differ from the centre
    in the same way at some places: the less slack, the more of them.
    A node that needs ``k`` of its ``m`` shared differences meets its partners among its ``m - k + 1``
    rarest ones. So members of a large group meet those that were changed at the same place, not each other.
    """
    step = 2 * (100 + like.percent)
    # The most slack that a node of another component has.
    per_root = spokes.groupBy("centre", "root").agg(F.max("slack").alias("slack"))
    top = per_root.groupBy("centre").agg(F.max(F.struct("slack", "root")).alias("top"))
    next_best = F.max(F.when(F.col("root") != F.col("top.root"), F.col("slack"))).alias("next")
    best = per_root.join(top, "centre").groupBy("centre").agg(F.first("top").alias("top"), next_best).where("next is not null")
    other = F.when(F.col("root") == F.col("top.root"), F.col("next")).otherwise(F.col("top.slack"))
    needs = F.greatest(F.ceil(-(F.col("slack") + other) / step), F.lit(1))
    rated = spokes.join(best, "centre").select("centre", "node", "root", "slack", "away", needs.alias("needs")).where(F.size("away") >= F.col("needs"))

    places = rated.select("centre", "node", "root", "slack", "needs", F.explode("away").alias("place"))
    owners = places.groupBy("centre", "place").agg(F.count(F.lit(1)).alias("owners")).where("owners > 1")
    of_node = Window.partitionBy("centre", "node")
    ranked = places.join(owners, ["centre", "place"]).select(
        "centre", "place", "node", "root", "slack", "needs",
        F.row_number().over(of_node.orderBy("owners", "place")).alias("rank"), F.count(F.lit(1)).over(of_node).alias("shared"),
    )
    rare = ranked.where("rank <= shared - needs + 1").drop("rank", "needs").checkpoint()
    right = rare.select("centre", "place", *[F.col(c).alias(f"{c}_b") for c in ("node", "root", "slack", "shared")])
    enough = F.col("slack") + F.col("slack_b") + F.least("shared", "shared_b") * step >= 0
    met = rare.join(right, ["centre", "place"]).where("root < root_b").where(enough)
    return _ordered(met.select("node", F.col("node_b").alias("other")))


def _alike(pairs: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """Those of ``pairs (a, b)`` whose full shingle sets are alike enough."""
    a = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("x"))
    b = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("y"))
    sized = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * like.percent
    both = F.size(F.array_intersect("x", "y"))
    a, b = a.join(pairs, "a", "left_semi"), b.join(pairs, "b", "left_semi")
    return pairs.join(a, "a").join(b, "b").where(sized).where(both * 100 >= (F.col("n_a") + F.col("n_b") - both) * like.percent).select("a", "b")
