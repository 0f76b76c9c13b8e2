"""Text operators against brute force and exact round trips, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lakecensus.llm import blob_ledger, leaks, near_copies, quality, repeats, token_files, trie_bpe, warc, winnowing, wrappers
from lakecensus.llm.components import components
from lakecensus.llm.word_ids import WordIds

DOCS = "doc_id long, text string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "ra", "le", "d", "vi", "st", "po")]
ODD = [None, "", " ", "\n", "a", "naïve café — 東京 🙂", "x  y\t\tz \n\n end ", "it's THE ΟΔΟΣ's", "<|endoftext|> a<|endoftext|>", "é b\x85c\x1cd"]


def words(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    plain = [" ".join(words(rng, rng.randrange(1, 300))) for _ in range(40)]
    copies = [plain[0], plain[0], plain[1][:-3], " ".join(words(rng, 30)) + plain[2] + plain[3]]
    return ODD + plain + copies + ["z" * 3_000, "ab" * 1_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(3)


def test_warc_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a.example/x?y#z", long), (2, None, long), (3, "http://b.example", long), (4, "http://b.example", None),
            (5, "http://c.example", "WARC/1.1\r\n\r\n short"), (5, "http://c.example", "again"), (None, "http://d.example", long)]
    warc.write_archives(spark.createDataFrame(rows, "key long, uri string, payload string"), str(tmp_path / "w"))
    found = warc.assemble_captures(warc.read_archives(spark, str(tmp_path / "w"))).collect()
    assert len(found) == len(rows) and all(len(r["requests"]) == len(r["metadata"]) == 1 for r in found)
    stored = sorted(bytes(r["capture"]["payload"]).decode() for r in found if r["capture"]["record_type"] == "response")
    assert stored == sorted([long, "", "WARC/1.1\r\n\r\n short", "again"])
    revisits = [r["metadata"][0]["fields"] for r in found if r["capture"]["record_type"] == "revisit"]
    assert sorted((f.get("capture-key") or "", f["payload-stored-by"]) for f in revisits) == [("", "3"), ("1", "3"), ("2", "3")]


def test_captures_join_through_links_in_both_directions(spark):
    rows = [("r", "response", ["q"]), ("q", "request", []), ("m", "metadata", ["q"]), ("lost", "metadata", ["nowhere"]), ("s", "response", [])]
    made = spark.createDataFrame(rows, "record_id string, record_type string, concurrent_to array<string>")
    records = made.select("*", *[F.lit(None).cast("map<string,string>").alias(c) for c in ("http_headers", "fields")], F.lit(b"").alias("payload"))
    found = {r["capture_id"]: ([q["record_id"] for q in r["requests"]], [m["record_id"] for m in r["metadata"]])
             for r in warc.assemble_captures(records).collect()}
    assert found == {"r": (["q"], ["m"]), "s": ([], [])}


def test_token_files_hold_each_document_in_order(spark, docs, texts, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    manifest = token_files.write_token_files(docs, str(tmp_path / "t"), path, 2)
    index = token_files.read_document_index(spark, str(tmp_path / "t"), [m[0] for m in manifest], token_files.id_type(path))
    encoder, start = Tokenizer.from_file(path), 0
    for row, (doc_id, text) in zip(sorted(index.collect(), key=lambda r: r["start"]), enumerate(texts), strict=True):
        n = len(encoder.encode(text or "", add_special_tokens=False).ids) + 1
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, n)
        start += n


def test_both_encoders_equal_the_library(texts):
    rng = random.Random(1)
    odd = ["".join(rng.choice("aAE \n\t'\x1c\x85 sdlrve19.,<|>éñ́　Σ") for _ in range(50)) for _ in range(3_000)] + [t or "" for t in texts]
    for name, encode in (("byte_bpe_50k.json", lambda d: trie_bpe.TrieBpe(d).encode), ("word_bpe_49k.json", lambda d: lambda rows: list(map(WordIds(d).encode, rows)))):
        library = Tokenizer.from_file(tokenizer_file(name))
        expected = [e.ids for e in library.encode_batch(odd, add_special_tokens=False)]
        assert [np.frombuffer(b, "<u4").tolist() for b in encode(library.to_str())(odd)] == expected


def test_encoding_decodes_to_the_text(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    back = trie_bpe.decode_ids(trie_bpe.encode_texts(docs, path), path)
    assert back.where("decoded != coalesce(text, '')").isEmpty() and back.count() == docs.count()


def test_secret_scan_finds_spans_and_skips_known_content(spark, tmp_path):
    # Made-up credentials.
    rows = [(1, "é token=token: \"abcdefgh\" api_key = 'abc/def' x"), (2, "AKIA" + "B" * 16 + " " + "0f" * 12), (3, None), (4, "password: 12345"), (1, "AKIA" + "B" * 16 + " " + "0f" * 12)]
    folder = str(tmp_path / "ledger")
    first = blob_ledger.scan(spark.createDataFrame(rows, DOCS), "text", folder).collect()
    found = {(r["doc_id"], r["text"]): [tuple(s) for s in r["secrets"]] for r in first}
    assert len(first) == 5 and found[rows[1]] == found[rows[4]] == [("access", 0, 20), ("hex", 21, 45)]
    assert found[rows[0]] == [("assign", 26, 44)] and found[rows[2]] == found[rows[3]] == []
    more = rows + [(9, "secret=abcdef")]
    blob_ledger.scan(spark.createDataFrame(more, DOCS), "text", folder).collect()
    ledger = spark.read.schema(blob_ledger.LEDGER_SCHEMA).parquet(folder)
    assert ledger.count() == ledger.select("blob", "rule").distinct().count() == 5 * len(blob_ledger.RULES)


def test_string_tiles_cover_reordered_passages(spark):
    rng = random.Random(3)
    a, b, noise = words(rng, 12), words(rng, 9), words(rng, 200)
    bench = spark.createDataFrame([(1, " ".join(a + b)), (2, "Only three words"), (3, None), (4, "")], "item_id long, text string")
    rows = [(1, " ".join(noise[:50] + b + noise[50:90] + a).upper()), (2, " ".join(noise)), (3, None), (4, "so only, three words."), (5, " ".join(noise + a[:6]))]
    found = leaks.with_leaks(spark.createDataFrame(rows, DOCS), bench).collect()
    assert {r["doc_id"]: [(x["item_id"], x["coverage"], len(x["tiles"])) for x in r["leaks"]] for r in found} == {
        1: [(1, 1.0, 2)], 2: [], 3: [], 4: [(2, 1.0, 1)], 5: []}


def test_repeated_strings_equal_brute_force(docs, texts):
    length, data = 100, [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in data for i in range(len(b) - length + 1))
    cut = {r["node"]: r["spans"] for r in repeats.repeated_spans(docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"), F.coalesce("text", F.lit("")).alias("text")), length, 16).collect()}
    nodes = {r["doc_id"]: r["node"] for r in docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("node")).collect()}
    for doc_id, b in enumerate(data):
        expected = {p for i in range(len(b) - length + 1) if seen[b[i:i + length]] > 1 for p in range(i, i + length)}
        assert {p for s in cut.get(nodes[doc_id], []) for p in range(s["start"], s["end"])} == expected


def test_winnowing_keeps_the_rightmost_least_run_of_each_window(docs):
    out = winnowing.with_fingerprint(docs, "text", "kept").select("text", "kept", winnowing.positions("kept").alias("at"), winnowing.hashes("kept").alias("h"))
    for row in out.collect():
        n = len(re.findall(r"[^ \t\n\x0b\f\r]+", row["text"] or ""))
        assert (n == 0) == (row["at"] == [])
        if n:
            grams, at = max(1, n - winnowing.GRAM + 1), sorted(row["at"])
            assert at[0] < winnowing.WINDOW and at[-1] >= grams - winnowing.WINDOW
            assert all(b - a <= winnowing.WINDOW for a, b in zip(at, at[1:]))


def test_fingerprints_of_short_texts_equal_brute_force(spark):
    rng, size = random.Random(6), winnowing.GRAM
    rows = [(n, words(rng, n)) for n in range(1, 45) for _ in range(3)]
    runs = {" ".join(w[i:i + size]) for _, w in rows for i in range(max(1, len(w) - size + 1))}

    def kept(texts):
        out = winnowing.with_fingerprint(spark.createDataFrame([(0, t) for t in texts], DOCS), "text", "kept")
        return {r["text"]: list(zip(r["h"], r["at"])) for r in out.select("text", F.transform("kept", lambda v: F.shiftright(v, 31)).alias("h"), winnowing.positions("kept").alias("at")).collect()}

    hashed = {run: found[0][0] for run, found in kept(runs).items()}
    got = kept({" ".join(w) for _, w in rows})
    for _, w in rows:
        h = [(hashed[" ".join(w[i:i + size])], -i) for i in range(max(1, len(w) - size + 1))]
        least = {min(h[i:i + winnowing.WINDOW]) for i in range(max(1, len(h) - winnowing.WINDOW + 1))}
        assert got[" ".join(w)] == [(value, -at) for value, at in sorted(least, key=lambda v: -v[1])]


def test_next_rows_run_down_and_around(spark):
    rows = [(i, f"t{i}") for i in random.Random(2).sample(range(1_000), 200)]
    got = dict(map(tuple, winnowing.with_next(spark.createDataFrame(rows, DOCS), "doc_id", ["text"], 7).select("text", "next_text").collect()))
    order = [t for _, t in sorted(rows, reverse=True)]
    assert got == dict(zip(order, order[1:] + order[:1]))


def test_near_copies_equal_brute_force(spark):
    rng, rows = random.Random(9), [(900, None), (901, ""), (902, "one two"), (903, "ONE two"), (904, "one")]
    for group in range(12):
        base = words(rng, rng.randrange(20, 200))
        for _ in range(6):
            text = list(base)
            for _ in range(rng.randrange(0, 5)):
                text[rng.randrange(len(text))] = "changed"
            rows.append((len(rows), " ".join(text)))
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in sets):
            break
    got = near_copies.find_components(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_a_copy_goes_though_its_doc_id_has_another_text(spark):
    rng = random.Random(8)
    a, b = " ".join(words(rng, 40)), " ".join(words(rng, 40))
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (2, b), (None, a)], DOCS)
    assert sorted(map(tuple, corpus_pipeline.distinct_texts(spark, docs, "").collect()), key=str) == [(1, a), (2, b), (None, a)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 90)] + [(5, 5)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(20, 90)]}}


def test_quality_model_tells_junk_from_prose(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(w + ("!!" if i % 4 == 0 else "") for w in words(rng, rng.randrange(5, 80)))) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(160)] + [(None, 1), (3, None)], "doc_id long, quality int")
    table = spark.createDataFrame(rows + [(500, None), (501, "")], DOCS).withColumn("score", F.lit("replaced"))
    scored = quality.with_quality(table, quality.fit(table, labels)).collect()
    held = [r for r in scored if 160 <= r["doc_id"] < 240]
    assert len(scored) == 242 and sum((r["score"] >= 0.5) == (r["doc_id"] % 4 != 0) for r in held) >= 76


def test_page_text_leaves_out_everything_around_the_article(spark):
    def page(body: str, top: str = "article") -> str:
        return (f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li>Menu</ul></nav><div class='cookie-notice'>OK?</div>"
                f"<{top}>{body}<section class=comments><p>First!</p></section></{top}><aside>More</aside><form>Mail<input></form><footer>&copy; x</footer></body>")

    rows = [("http://a.example/1", page("<h1>A &amp; b</h1><p>One\n <b>two</b><p>3 &lt; 4")), ("http://a.example/2", page("<h1>B</h1><ul><li>x<li>y</ul>")),
            ("http://b.example/1", page("<p>Long text here</p><p>and more of it</p>", "div")), (None, None), ("http://a.example/3", "")]
    got = {r["url"]: r["main_text"] for r in wrappers.with_main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert got == {rows[0][0]: "A & b\nOne two\n3 < 4", rows[1][0]: "B\nx\ny", rows[2][0]: "Long text here\nand more of it", None: "", rows[4][0]: ""}
    assert wrappers.align(["h", "p"], ["h", "p", "p", "q"]) == ["h", "p+", "q?"]


def main_texts(spark, pages: list[str]) -> list[str]:
    rows = [(f"http://a.example/{i}", page) for i, page in enumerate(pages)]
    found = {r["url"]: r["main_text"] for r in wrappers.with_main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    return [found[url] for url, _ in rows]


def test_pages_of_several_templates_on_one_host_keep_their_text(spark):
    kinds = ["<article><p>{}</p></article>", "<main><p>{}</p></main>", "<div class=story><p>{}</p></div><div class=latest><p>short {}</p></div>", "<div class=entry><p>{}</p></div>"]
    texts = [f"text {i} " + "long " * (i + 9) + "end" for i in range(12)]
    assert main_texts(spark, ["<body>" + kinds[i % 4].format(t, i) + "</body>" for i, t in enumerate(texts)]) == texts


def test_containers_named_like_an_aside_keep_the_main_text():
    def main(page: str) -> list[str]:
        found = wrappers.slots(page)
        wanted = wrappers.main_slots([name for name, _ in found], wrappers.block_sizes(found))[1]
        return [text for name, text in found if name in wanted]

    article, side = "<article><p>Long text of the page</p></article>", "<div class=sidebar><p>More</p></div>"
    plain = "<div class=text><p>Long text of the page</p></div>"
    for body in (article, f"<main>{plain}</main>", plain):
        for page in ("<div class='layout has-sidebar'>{}</div>", "<form>{}</form>", "<form><div id=comments-open>{}</div></form>"):
            assert main(f"<body><nav>Menu</nav>{page.format(body + side)}<footer>x</footer>") == ["Long text of the page"]
    teaser = "<div class=related><article>Read on</article></div>"
    assert main(f"<body>{plain}{teaser}<div class=comments><p>{'First! ' * 20}</p></div>") == ["Long text of the page"]


def test_texts_of_the_template_inside_the_article_are_left_out(spark):
    texts = [f"text {i} " + "long " * (i + 9) + "end" for i in range(8)]
    bylines = ["Staff"] * 7 + ["Bo"]
    pages = [f"<article><div class=by>{by}</div><p>Tip of the day</p><p>{t}</p><p>more {t}</p>{'<p>Read our guide</p>' * (i != 3)}</article>" for i, (by, t) in enumerate(zip(bylines, texts))]
    assert main_texts(spark, pages) == [f"{by}\n{t}\nmore {t}" for by, t in zip(bylines, texts)]
    copies = [f"<article><p>{texts[7]}</p><p>{n} readers</p></article>" for n in (5, 6, 7)]
    assert main_texts(spark, copies) == [f"{texts[7]}\n{n} readers" for n in (5, 6, 7)]


def test_every_host_gets_a_wrapper_that_its_texts_are_read_by(spark):
    rows = [("a", "article", ["article/h1=1", "article/p=2", "article/p=3"], [5, 9, 9]), ("a", "article", ["article/h1=4", "article/p=5", "article/ul/li=6"], [5, 9, 9]), ("b", "main", ["main/p=7"], [9])]
    streams = spark.createDataFrame(rows, "host string, part string, items array<string>, lengths array<int>")
    got = {(r["host"], r["part"]): r["wrapper"] for r in wrappers.infer_wrappers(streams).collect()}
    assert got == {("a", "article"): ["article/h1", "article/p+", "article/ul/li?"], ("b", "main"): ["main/p"]}
    page = [("article/h1", "T"), ("!nav/p", "Menu"), ("article/p", "one"), ("article/p", "two")]
    assert wrappers.matched_texts(page, got["a", "article"]) == ["T", "one", "two"]


def test_headings_that_all_pages_share_stay_in_the_text(spark):
    pages = [f"<article><h1>Dish {i}</h1><h2>Ingredients</h2><ul><li>Salt<li>{i} eggs</ul><h2>Method</h2><table><tr><th>Step<td>Stir {i} times</table>"
             f"<dl><dt>Serves<dd>{i}</dl><p>Print this page</p></article>" for i in range(6)]
    assert main_texts(spark, pages) == [f"Dish {i}\nIngredients\nSalt\n{i} eggs\nMethod\nStep\nStir {i} times\nServes\n{i}" for i in range(6)]


def test_site_header_outside_the_article_is_left_out(spark):
    text = "Long text of the page"
    pages = [f"<body><div class=header>Site name {i}</div><p>{text} {i}</p><p>more {i}</p></body>" for i in range(4)]
    assert main_texts(spark, pages) == [f"{text} {i}\nmore {i}" for i in range(4)]
    own = [f"<article><div class=header>Title {i}</div><p>{text} {i}</p></article>" for i in range(2)]
    own += [f"<body><div class=has-header><div class=post-header>Title {i}</div><p>{text} {i}</p></div></body>" for i in (2, 3)]
    assert main_texts(spark, own[:2]) == [f"Title {i}\n{text} {i}" for i in range(2)]
    assert [[t for n, t in wrappers.slots(p) if "!" not in n] for p in own[2:]] == [[f"Title {i}", f"{text} {i}"] for i in (2, 3)]


def test_teasers_marked_up_as_articles_are_left_out(spark):
    teaser, text = "<article><h3>Other {0}</h3><p>Read on {0}</p></article>", "<article><h1>T {0}</h1><p>Long text of page {0}</p>{1}</article>"
    kinds = [text.format("{0}", "") + teaser, teaser + text.format("{0}", ""), text.format("{0}", teaser), f"<article><p>T {{0}}</p>{text.format('{0}', '')}</article>"]
    got = main_texts(spark, [f"<body><main>{k.format(i)}</main></body>" for i, k in enumerate(kinds)])
    assert got == [f"T {i}\nLong text of page {i}" for i in range(3)] + ["T 3\nT 3\nLong text of page 3"]


def test_empty_tables_give_empty_results(spark, tmp_path):
    none = spark.createDataFrame([], DOCS)
    assert near_copies.find_components(none).isEmpty() and repeats.without_repeats(none).isEmpty()
    assert winnowing.with_next(none, "doc_id", ["text"], 4).isEmpty() and blob_ledger.scan(none, "text", str(tmp_path / "l")).isEmpty()
    assert token_files.write_token_files(none, str(tmp_path / "t"), tokenizer_file("word_bpe_49k.json"), 2) == []
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.with_quality(none, quality.fit(none, labels)).isEmpty()
    assert wrappers.with_main_text(spark.createDataFrame([], "url string, html string")).isEmpty()
