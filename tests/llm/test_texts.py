"""Each text operation against a plain-Python version, on the odd tables and rows made up here."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from shopbeam.llm import (
    length_buckets,
    license_spans,
    line_dedup,
    quality_outliers,
    queries,
    simhash,
    site_style,
    token_blocks,
    token_counts,
    url_rules,
    winnowing,
)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, host string"


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark, odd):
    """The odd documents, with made-up rows: nulls, blanks, repeats, long text, and clashing columns."""
    long = " ".join(f"w{i % 700}" for i in range(60_000))
    extra = ["", " \n\t ", None, long, long, "É é İ the A b", "one two\none two\none two", "x" * 50_000, "Released under the MIT License."]
    own = spark.createDataFrame([(10**6 + i, t, None, None, "a", "b") for i, t in enumerate(extra)], SCHEMA)
    rows = spark.read.parquet(f"{odd}/documents.parquet").selectExpr("doc_id", "text", "lang", "source", "'a' n_words", "'b' host")
    return rows.union(own)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_quality_counts_and_verdicts(docs, texts):
    rows = quality_outliers.judged(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = spaced(texts[r["doc_id"]])
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        again = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
        lines = [x for x in (texts[r["doc_id"]] or "").split("\n") if spaced(x)]
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(again))
        assert not (r["base_failed"] and r["kept"])
        assert r["base_failed"] == (len(words) < 10 or 100 * len(again) > 20 * len(words))


def test_contamination(spark, odd, docs, texts):
    # Made-up items: short, wordless, null, without an id, and with an accented capital.
    more = [(900, "The of"), (None, "and the"), (901, ""), (902, None), (903, "É é"), (903, "the")]
    bench = spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text")
    bench = bench.union(spark.createDataFrame(more, bench.schema))
    windows = {}
    for item, text in bench.collect():
        w = plain(text)
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item)
    sizes = {len(w) for w in windows}
    for r in winnowing.contamination(docs, bench).collect():
        words, hit, items = plain(texts[r["doc_id"]]), set(), set()
        for n, k in ((n, k) for n in sizes for k in range(len(words) - n + 1)):
            if found := windows.get(tuple(words[k : k + n])):
                hit.update(range(k, k + n))
                items |= found
        names = sorted(str(x) for x in items if x is not None)
        assert (r["n_words"], r["n_hit"], r["n_items"]) == (len(words), len(hit), len(names))
        assert r["items_sha256"] == hashlib.sha256(",".join(names).encode()).hexdigest()


def test_url_rules(spark, odd):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block"), (None, "/", "block")]
    pages = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url")
    pages = pages.union(spark.createDataFrame([(-1, None), (-2, "no scheme"), (-3, "x://A.Org"), (-4, "x://a.org/?q"), (-4, "x://a.org/?q")], pages.schema))
    rows = url_rules.judged_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(rows) == pages.count()
    for r in rows:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r["url"] or "")
        host, path = (m[1].translate(LOWER), m[2]) if m else ("", "")
        fit = [(len(h + p), h + p, v) for h, p, v in rules if h and f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, *(max(fit)[1:] if fit else (None, "allow")))


def test_lines_one_word_apart(spark):
    first = "a b c d e f g h i j k"
    lines = [first, "a b c d e X g h i j k", "b c d e f g h i j k", first + " l", "z " + first, "a b X d e X g h i j k", "q r s", "q r t", "q r s", " ", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(lines)], "doc_id long, text string, line string")
    kept = {r["doc_id"]: r["text"] for r in line_dedup.deduplicated(docs).collect()}
    assert [kept[i] for i in range(len(lines))] == [first, "", "", "", "", "", "q r s", "q r t", "", " ", None]


def test_near_lines_of_reordered_and_repeated_words(spark):
    dice = random.Random(3)
    lines = ["| 1 | 2 | 3 | 4 | 5 |", "| 2 | 1 | 3 | 4 | 5 |", "| 2 | 1 | 3 | 4 | 6 |"]
    lines += [" ".join(dice.choice("ab") for _ in range(dice.randint(10, 13))) for _ in range(120)]

    def near(a, b):
        short, long = sorted((a.split(), b.split()), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(short, long)) <= 1
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in line_dedup.deduplicated(docs).collect()}
    assert kept == {i: "" if any(near(x, y) for y in lines[:i]) else x for i, x in enumerate(lines)}
    assert (kept[1], kept[2]) == (lines[1], "")


def test_exact_lines_go_once(docs, texts):
    kept = Counter(x for r in line_dedup.deduplicated(docs).collect() for x in (r["text"] or "").split("\n") if spaced(x))
    every = {x for t in texts.values() for x in (t or "").split("\n") if spaced(x)}
    assert set(kept.values()) == {1}
    assert {x for x in every if len(spaced(x)) < line_dedup.NEAR_WORDS} <= set(kept)


def test_near_duplicates(docs, texts):
    codes = {}
    for i, t in texts.items():
        w = spaced((t or "").translate(LOWER))
        h = [xxhash.xxh64_intdigest(" ".join(w[k : k + 3]), 42) for k in range(max(len(w) - 2, 1))] if w else []
        codes[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    ids = sorted(codes)
    values = np.array([codes[i] for i in ids], np.uint64)
    label = np.arange(len(ids))
    near = [np.flatnonzero(np.bitwise_count(values ^ v) <= 3) for v in values]
    while not np.array_equal(new := np.array([label[n].min() for n in near]), label):
        label = new
    for r in simhash.near_duplicates(docs).collect():
        assert int(r["fingerprint"], 16) == codes[r["doc_id"]]
        assert r["component_id"] == ids[label[ids.index(r["doc_id"])]]


def test_one_row_of_each_group_of_near_copies_stays(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (None, c), (1, d), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (None, b), (None, c), (1, d), (3, None)])


def test_dense_fingerprint_groups():
    codes = np.unique(np.random.default_rng(1).integers(0, 1 << 12, 1500).astype(np.uint64) << np.uint64(3))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    assert (simhash.forest(len(codes), *simhash.close_links(codes, codes, 3)) == 0).all()


def test_token_counts_equal_the_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, counts, dice = Tokenizer.from_file(path), token_counts.PieceCounts(path), random.Random(1)
    made = ["".join(dice.choice("ab E's\t\n\x1c1٣é漢!.,-_  😀") for _ in range(60)) for _ in range(500)] + [" <|endoftext|>a, b"]
    assert [counts.of(t) for t in made] == [len(library.encode(t).ids) for t in made]
    for r in token_counts.token_counts(docs, path).collect():
        t = texts[r["doc_id"]] or ""
        assert (r["n_bytes"], r["n_tokens"]) == (len(t.encode()), len(library.encode(t).ids))


def test_token_blocks_round_trip(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    for ids in ([5], [7, 7], [0, 2**32 - 1] * 9, list(range(5000))):
        assert token_blocks.unpack_block(token_blocks.pack_block(np.array(ids, np.uint32))).tolist() == ids
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_blocks.write_tokens(docs, f"{tmp_path}/ids", path, 2)
    rows = {r["doc_id"]: r for r in token_blocks.read_tokens(spark, f"{tmp_path}/ids").collect()}
    library, start = Tokenizer.from_file(path), 0
    for i in sorted(texts):
        ids = np.array(library.encode(texts[i] or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(rows[i])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_bucket_bounds_are_optimal():
    dice = random.Random(2)
    for _ in range(100):
        values = sorted(dice.sample(range(40), dice.randint(1, 7)))
        histogram, k = [(v, dice.randint(1, 9)) for v in values], dice.randint(1, 4)

        def padding(bounds):
            return sum(c * (min(b for b in bounds if b >= v) - v) for v, c in histogram)

        choices = (c + (values[-1],) for r in range(k) for c in itertools.combinations(values[:-1], r))
        assert padding(length_buckets.best_bounds(histogram, k)) == min(map(padding, choices))


def test_batches_keep_all_documents_within_budget(docs, texts):
    rows = length_buckets.packed(docs, buckets=4, budget=2000).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    sizes = Counter((r["bucket_length"], r["part"], r["batch"]) for r in rows)
    assert all(n == 1 or n * length <= 2000 for (length, _, _), n in sizes.items())


def test_batches_are_packed_by_tokens(spark, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = ["漢字仮名交じり文" * 50, "one two", "x1y2" * 300, "", None]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for packed in (queries.document_batches(spark, str(tmp_path)), corpus_pipeline.pack(spark, docs, str(tmp_path))):
        assert {r["doc_id"]: r["n_tokens"] for r in packed.collect()} == {i: len(library.encode(t or "").ids) for i, t in enumerate(rows)}


def test_license_places_and_labels(docs, texts):
    for r in license_spans.license_spans(docs).collect():
        words, at = plain(texts[r["doc_id"]]), []
        for phrase in (p.split() for p, _ in license_spans.PHRASES):
            at += [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        assert (r["n_words"], r["n_base"], r["first_word"]) == (len(words), len(at), min(at, default=None))
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))


def test_main_text_of_made_up_pages(spark):
    article = "<article><header><h1>Head &amp; line</h1></header><p>One <b>bo</b>ld\n word<p>Two</article>"
    html = "<nav>Menu</nav><script>'</p>'</script><div class='promo'>Buy</div><div class='x'>Same on all</div>" + article
    rows = [(i, f"http://h.example/{i}", html + f"<div class='comments'>Me {i}</div><footer>F</footer>") for i in range(12)]
    pages = spark.createDataFrame([*rows, (99, None, None), (100, "http://h.example/", "")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in site_style.main_texts(pages).collect()}
    assert {got[i] for i in range(12)} == {"Head & line One bold word Two"}
    assert got[99] == got[100] == ""


@pytest.mark.parametrize(
    "html",
    [
        "<div class='content no-sidebar'><article>Text</article></div>",
        "<div class='page has-header'><p>Text</div><div class='x-menu'>M</div>",
        "<div class='header-layout'><article>Text</article><div class='comments'><article class='comment'>Long reply</article></div></div>",
        "<main><div class='menu-layout'><article>Text</article></div></main><div class='related'><article>T</article></div>",
        "<form><p>Text</p><div class='search'>S</div></form>",
        "<html><head><title>T</title><meta charset='utf-8'><body><p>Text",
        "<title>T</title><p>Text",
        "<head><title>T</title>Text",
        "<article>Text <span class='share'>Share</span></article>",
        "<article><div class='entry-content comments-open'>Text</div></article>",
        "<article><div class='content ad-free'>Text</div><div class='ad'>Much longer advert</div></article>",
        "<article><div class='header-text'>Text</div><div class='comments'>Much longer comment</div></article>",
        "<div class='post'>Text</div><div class='comments'><p>Much longer comment</p><article>Reply</article></div>",
    ],
)
def test_names_and_open_heads_leave_the_content(html):
    assert [text for _, _, text in site_style.page_blocks(html)] == ["Text"]


def test_copies_keep_their_text_and_repeated_notices_go(spark):
    def page(number, tag):
        own = "".join(f"<p>Paragraph {k} of page {number}</p>" for k in range(10))
        return f"<{tag} class='content'>{own}<p>All rights are ours</p></{tag}>"

    # Two hosts, with and without article elements: 60 copies of one page, and 20 others.
    rows = [(i, f"http://{tag}.example/{i}", page(max(i - 59, 0), tag)) for tag in ("div", "article") for i in range(80)]
    # Near copies: each has one paragraph of its own.
    rows += [(i, f"http://near.example/{i}", page(0, "div").replace("Paragraph 3", f"Version {i}")) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for r in site_style.main_texts(pages).collect():
        near = "near" in r["url"]
        number = 0 if near else max(r["page_id"] - 59, 0)
        own = [f"Paragraph {k} of page {number}" for k in range(10) if not (near and k == 3)]
        assert all(text in r["text"] for text in own)
        assert near or "rights" not in r["text"]


def test_repeated_branches_and_texts_match_a_plain_tree(spark):
    # Made-up hosts of several sizes: notices that take turns, teasers of their own, and a paragraph on a third
    # of all articles and one on most.
    def page(host, i):
        shared = "<p>On a third</p>" * (i % 3 == 0) + "<p>On most</p>" * (i % 5 > 0)
        return (
            f"<div class='strip'><i>Notice {i % 2}</i></div><div class='teaser'><p>Teaser {i}</p><p>{host}</p></div>"
            f"<article><p>First words of page {i}</p>{shared}<p>Last words of page {i}</p></article>"
        )

    sizes = {"a.example": 7, "b.example": 40, "c.example": 400}
    rows = [(i, f"http://{host}/{i}", page(host, i)) for host, size in sizes.items() for i in range(size)]
    got = {(r.url, r.text) for r in site_style.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}

    def importance(values, pages):
        counts = Counter(values)
        return sum(1 - math.log(counts[v]) / math.log(pages) for v in values) / len(values)

    want = set()
    for host, size in sizes.items():
        judged = size >= site_style.MIN_PAGES
        # A layout per page and the texts of each node; the layouts are all alike.
        strip = [f"Notice {i % 2}" for i in range(size)] + ["layout"] * size
        teaser = [t for i in range(size) for t in (f"Teaser {i}", host)] + ["layout"] * size
        line = [host] * size + [f"Teaser {i}" for i in range(size)] + ["layout"] * size
        low = [judged and importance(v, size) < site_style.LEAST_IMPORTANCE for v in (strip, teaser, line)]
        for i in range(size):
            parts = [] if low[0] else [f"Notice {i % 2}"]
            parts += [] if low[1] or low[2] else [f"Teaser {i}", host]
            parts += [f"First words of page {i}"] + ["On a third"] * (i % 3 == 0)
            parts += ["On most"] * (i % 5 > 0 and not judged) + [f"Last words of page {i}"]
            want.add((f"http://{host}/{i}", " ".join(parts)))
    assert got == want


def test_empty_tables(spark, docs, odd):
    none = docs.limit(0)
    bench = spark.read.parquet(f"{odd}/benchmark.parquet")
    for job in (quality_outliers.judged, line_dedup.deduplicated, simhash.near_duplicates, length_buckets.packed, license_spans.license_spans):
        assert job(none).count() == 0
    assert winnowing.contamination(none, bench).count() == 0
    assert site_style.main_texts(spark.read.parquet(f"{odd}/pages.parquet").limit(0)).count() == 0


def test_words_match_whatever_stands_between_them(spark):
    # Made-up words: lower case would end the first one in another letter before an apostrophe than before a blank.
    rest = " c d e f g h i j"
    docs = spark.createDataFrame([(1, "ΑΣ'Β" + rest), (2, "ας'Β" + rest)], "doc_id long, text string")
    items = spark.createDataFrame([("a", "ΑΣ Β" + rest)], "item_id string, text string")
    got = {r.doc_id: (r.n_hit, r.contaminated) for r in winnowing.contamination(docs, items).collect()}
    assert got == {1: (10, True), 2: (0, False)}
