"""Main text of web pages by wrappers inferred per host.

A page is read as a stream of text slots, each named by the block elements
around it. Which part is the main text is decided among the slots that a page
itself has, so pages of several templates can share a host; where no element
names that part, it is the block that has the most text on the host's pages
with it.

A wrapper is a regular expression without alternatives over the slots of the
main part: an item may be optional (``?``), may repeat (``+``), and may have a
fixed text. It starts as the first page's stream and is aligned with the
streams of the host's other pages; where they differ, the odd items become
optional, repeated or free in their text. Every host gets a wrapper for each
main block that its pages have, and a page's text is what the free items of its
wrapper match. Paragraphs that are still fixed at the end belong to the template
and are left out; fixed headings, list items and table cells are part of the
text, as in recipes that all have "Ingredients".
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from difflib import SequenceMatcher

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecensus.llm.batches import with_computed
from lakecensus.session import new_work_dir

SALTS = 32  # parts that a host's streams are first aligned in
# Elements whose content is no text of the page, blocks that part text, and blocks that end a paragraph before them.
UNSEEN = "script|style|noscript|template|svg|math|iframe|object|select|textarea|title|canvas|audio|video"
BLOCKS = set("""html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th
    blockquote pre figure figcaption address details summary hr nav header footer aside form fieldset legend dialog menu center""".split())
VOID = {"hr"}
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Parts of a page that are not its main text, by element, and by a word in the class, id or role.
ASIDE = {"nav", "footer", "aside", "dialog", "menu"}
ASIDE_WORDS = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr
    notice notices alert popup modal overlay newsletter subscribe subscription signup login comment comments respond replies disqus
    sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead share sharing social related recommended widget
    toolbar pagination pager""".split())
# A block named header is the site's, unless another word says that it heads the text.
TEXT_WORDS = {"article", "post", "entry", "content", "story", "page"}
TOP = {"html", "body", "main", "article"}
# Items whose fixed text can belong to a template: paragraphs, and texts that stand in no block of their own.
PARAGRAPHS = r"(^|/)(p|div|section|article|main|body|address|center)(\.[a-z]+)?=[0-9a-f]+$"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNSEEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


class Block:
    """An open element: its name, whether it is never main text (``aside``), and whether it may be after all (``doubtful``)."""

    __slots__ = ("tag", "name", "aside", "doubtful")

    def __init__(self, tag: str, attributes: str, inside: bool):
        words = [w for m in NAMES.finditer(attributes) for w in re.findall("[a-z]+", (m[1] or m[2] or m[3] or "").lower())] if attributes else []
        firm = tag in ASIDE or (tag == "header" and not inside)
        self.tag, self.name = tag, tag + (f".{words[0]}" if words else "")
        heads_site = not inside and tag in ("div", "section", "table") and "header" in words and TEXT_WORDS.isdisjoint(words)
        self.doubtful = not firm and (tag == "form" or heads_site or (tag not in TOP and not ASIDE_WORDS.isdisjoint(words)))
        self.aside = firm or self.doubtful


def slots(page: str | None) -> list[tuple[str, str]]:
    """The page's texts in order, each with the path of its block; ``!`` marks parts that are never main text."""
    page = page or ""
    out, path, held, at = [], [], [], 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            out.append((tuple(path), text))

    for found in MARKUP.finditer(page):
        held.append(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "br":
            held.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        if found[2]:
            for i in range(len(path) - 1, -1, -1):
                if path[i].tag == tag:
                    del path[i:]
                    break
            continue
        if tag in VOID:
            continue
        ends = CLOSES.get(tag, ())
        while path and (path[-1].tag == "p" or path[-1].tag in ends):
            path.pop()
        path.append(Block(tag, found[4], any(b.tag in ("article", "main") for b in path)))
    held.append(page[at:])
    flush()
    _clear_containers(out)
    _mark_other_articles(out)
    return [("/".join("!" * b.aside + b.name for b in blocks), text) for blocks, text in out]


def _clear_containers(found: list[tuple[tuple[Block, ...], str]]) -> None:
    """Take the mark off blocks that look like an aside by their name but hold the page's main part.

    That is an article or main element with more text than all that is
    unmarked, or most of the page's text with next to nothing unmarked
    elsewhere: a long comment thread below a short text stays an aside.
    """
    sizes, cores = Counter(), {}
    for blocks, text in found:
        for i, block in enumerate(blocks):
            sizes[block] += len(text)
            if block.tag in ("article", "main"):
                cores[block] = blocks[:i]
    held = Counter()
    for core, around in cores.items():
        for block in around:
            held[block] = max(held[block], sizes[core])

    def unmarked() -> int:
        return sum(len(text) for blocks, text in found if not any(b.aside for b in blocks))

    total, free = sum(len(text) for _, text in found), unmarked()
    # Outer blocks come first.
    for block in [b for b in sizes if b.doubtful]:
        if held[block] > free or (2 * sizes[block] > total and sizes[block] > 9 * free):
            block.aside = False
            free = unmarked()


def _mark_other_articles(found: list[tuple[tuple[Block, ...], str]]) -> None:
    """Mark all articles but the one with the most text of its own, and those around it: the others are teasers or comments."""
    own = Counter()
    for blocks, text in found:
        articles = [b for b in blocks if b.tag == "article"]
        if articles and not any(b.aside for b in blocks):
            own[articles[-1]] += len(text)
    if len(own) > 1:
        best = max(own, key=own.get)
        around = next(blocks[:blocks.index(best) + 1] for blocks, _ in found if best in blocks)
        for article in own:
            article.aside = article not in around


def fold(items: list[str]) -> list[str]:
    """A stream or wrapper with repeats of up to four items in a row folded into repeated items."""
    out: list[str] = []
    for item in items:
        out.append(item)
        for size in range(1, 5):
            last, before = out[-size:], out[-2 * size:-size]
            if len(before) == size and [i.rstrip("?+") for i in last] == [i.rstrip("?+") for i in before]:
                out[-2 * size:] = [_item(a, "?" in a[-2:] and "?" in b[-2:], True) for a, b in zip(before, last)]
                break
    return out


def _item(item: str, optional: bool, repeated: bool) -> str:
    return item.rstrip("?+") + "+" * repeated + "?" * optional


def _slot(item: str) -> str:
    return item.rstrip("?+").partition("=")[0]


def align(a: list[str], b: list[str]) -> list[str]:
    """The wrapper that matches whatever either of two wrappers matches.

    Where one has a text and the other has something else in the same slot, the slot varies and loses its text.
    """
    names = [[i.rstrip("?+") for i in w] for w in (a, b)]
    out = []
    for kind, i, j, k, m in SequenceMatcher(None, *names, autojunk=False).get_opcodes():
        odd = a[i:j], b[k:m]
        if kind == "equal":
            out += [_item(x, "?" in x[-2:] or "?" in y[-2:], "+" in x[-2:] or "+" in y[-2:]) for x, y in zip(*odd)]
        elif both := set(map(_slot, odd[0])) & set(map(_slot, odd[1])):
            out += align(*[fold([_item(_slot(x), "?" in x[-2:], "+" in x[-2:]) if _slot(x) in both else x for x in w]) for w in odd])
        else:
            out += [_item(x, True, "+" in x[-2:]) for x in odd[0] + odd[1]]
    return fold(out)


def _block(name: str) -> str:
    """The block whose text a slot adds to: the one around it, or itself if it only groups text."""
    parent, _, last = name.rpartition("/")
    return name if last.partition(".")[0] in ("div", "section", "body", "td") else parent


def block_sizes(found: list[tuple[str, str]]) -> dict[str, int]:
    """Characters per block that can be the main one."""
    sizes = Counter()
    for name, text in found:
        if "!" not in name:
            sizes[_block(name)] += len(text)
    return dict(sizes)


def main_slots(names: Iterable[str], sizes: dict[str, float]) -> tuple[str, list[str]]:
    """A page's main block, and those of its slots ``names`` that hold main text: the ones in an article
    or main element, or else those below the block that has the most text on the host's pages with it."""
    names = [n for n in dict.fromkeys(names) if "!" not in n]
    for top in ("article", "main"):
        inside = [n for n in names if any(p.partition(".")[0] == top for p in n.split("/"))]
        if inside:
            path = inside[0].split("/")
            return "/".join(path[:[p.partition(".")[0] for p in path].index(top) + 1]), inside
    if not names:
        return "", []
    best = min(map(_block, names), key=lambda b: (-sizes.get(b, 0), b))
    return best, [n for n in names if n == best or n.startswith(f"{best}/") or not best]


def _with_text(name: str, text: str) -> str:
    return f"{name}={xxhash.xxh3_64_hexdigest(text)}"


def matched_texts(found: list[tuple[str, str]], wrapper: list[str]) -> list[str]:
    """The texts among a page's slots that free items of the wrapper match; fixed items match the template's own."""
    items = {item.rstrip("?+") for item in wrapper}
    fixed = any("=" in item for item in items)
    return [text for name, text in found if name in items and not (fixed and _with_text(name, text) in items)]


def infer_wrappers(streams: DataFrame) -> DataFrame:
    """``(host, part, wrapper)`` of every main block ``part`` of a host's pages.

    ``streams (host, part, items, lengths)`` has the slots of each page's main
    block with their texts' hashes. A paragraph that four fifths of at least three
    pages have is an item of its own; others are no part of a template and
    stand as their slot. Pages that share most of their text are copies, not a
    template. Equal streams count once, and they are aligned in parts before
    the parts' wrappers are, so a host with very many pages is no single task.
    """
    keys = ["host", "part"]
    total = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda s, n: s + n)
    pages = streams.groupBy(keys).agg(F.count(F.lit(1)).alias("pages"), F.sum(total).alias("chars")).where("pages > 2")
    texts = streams.select(*keys, F.explode(F.array_distinct(F.arrays_zip("items", "lengths"))).alias("t")).where(F.col("t.items").rlike(PARAGRAPHS))
    texts = texts.groupBy(*keys, F.col("t.items").alias("item")).agg(F.count(F.lit(1)).alias("n"), F.sum("t.lengths").alias("size")).where("n > 1")
    common = texts.join(pages, keys).where("5 * n >= 4 * pages").groupBy(keys).agg(
        F.collect_list("item").alias("common"), F.sum("size").alias("size"), F.first("chars").alias("chars")
    )
    # Written, so that Spark knows its size: a small one reaches the streams without a shuffle by host.
    path = f"{new_work_dir(streams.sparkSession, 'templates')}/common"
    common.where("2 * size <= chars").select(*keys, "common").write.parquet(path)
    common = streams.sparkSession.read.parquet(path)

    def fix():
        def one(items: list[str], common: list[str] | None) -> list[str]:
            known = set(common or ())
            return fold([i if i in known else _slot(i) for i in items])

        return lambda items, common: (list(map(one, items, common)),)

    marked = streams.join(common, keys, "left").select(*keys, "items", "common")
    distinct = with_computed(marked, ["items", "common"], "wrapper array<string>", fix, keep_inputs=False).distinct()

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        rows = sorted((list(w) for w in group["wrapper"]), key=lambda w: (len(w), w))
        wrapper = rows[0]
        for other in rows[1:]:
            wrapper = align(wrapper, other)
        return pd.DataFrame({"host": [group["host"].iloc[0]], "part": [group["part"].iloc[0]], "wrapper": [wrapper]})

    schema = "host string, part string, wrapper array<string>"
    salted = distinct.withColumn("salt", F.pmod(F.xxhash64("wrapper"), F.lit(SALTS)))
    return salted.groupBy(*keys, "salt").applyInPandas(merge, schema).groupBy(keys).applyInPandas(merge, schema)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages (url, html)`` with ``main_text``: its blocks of main text, one per line, without the template's own texts.

    Null and empty pages give an empty text. Pages without a host in their
    url count as one host. Repeated rows stay.
    """
    spark = pages.sparkSession
    hosted = pages.withColumn("_host", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://([^/?#]*)", 1)))
    folder = new_work_dir(spark, "wrappers")

    # Written, so that joins are planned with the tables' real size.
    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def read():
        def one(page: str | None) -> tuple[list[str], list[int], dict[str, int]]:
            found = [(name, text) for name, text in slots(page) if "!" not in name]
            return [_with_text(*slot) for slot in found], [len(text) for _, text in found], block_sizes(found)

        return lambda pages: tuple(zip(*map(one, pages)))

    def choose():
        def one(items: list[str], lengths: list[int], sizes: list[tuple[str, float]] | None) -> tuple[str, list[str], list[int]]:
            part, main = main_slots(map(_slot, items), dict(sizes or ()))
            wanted = set(main)
            at = [i for i, item in enumerate(items) if _slot(item) in wanted]
            return part, [items[i] for i in at], [lengths[i] for i in at]

        return lambda items, lengths, sizes: tuple(zip(*map(one, items, lengths, sizes)))

    found = stored(with_computed(hosted.select(F.col("_host").alias("host"), "html"), ["html"], "items array<string>, lengths array<int>, sizes map<string,bigint>", read, keep_inputs=False), "slots")
    sizes = stored(
        found.select("host", F.explode("sizes").alias("name", "size")).groupBy("host", "name").agg(F.avg("size").alias("size"))
        .groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("name", "size"))).alias("sizes")), "sizes"
    )
    mains = with_computed(found.drop("sizes").join(sizes, "host"), ["items", "lengths", "sizes"], "part string, items array<string>, lengths array<int>", choose, keep_inputs=False)
    wrappers = infer_wrappers(stored(mains.where(F.size("items") > 0).distinct(), "streams"))
    wrappers = wrappers.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("part", "wrapper"))).alias("_wrappers"))
    hosts = stored(sizes.join(wrappers, "host").select(F.col("host").alias("_host"), F.col("sizes").alias("_sizes"), "_wrappers"), "hosts")

    def extract():
        def one(page: str | None, sizes: list[tuple[str, float]] | None, wrappers: list[tuple[str, list[str]]] | None) -> str:
            found = slots(page)
            part, _ = main_slots((name for name, _ in found), dict(sizes or ()))
            return "\n".join(matched_texts(found, dict(wrappers or ()).get(part, [])))

        return lambda pages, sizes, wrappers: (list(map(one, pages, sizes, wrappers)),)

    return with_computed(hosted.join(hosts, "_host", "left"), ["html", "_sizes", "_wrappers"], "main_text string", extract).drop("_host", "_sizes", "_wrappers")
