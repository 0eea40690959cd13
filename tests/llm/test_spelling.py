"""Spelling groups against comparing every pair of words, on small made-up texts."""

import random
import re
from collections import Counter

from shopbeam.llm import spelling


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def _expected(texts, min_length, times):
    lower = ["".join(c.lower() if c < "a" else c for c in t) for t in texts if t]
    counts = Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= min_length)
    words = {w: n for w, n in counts.items() if n > 1}
    near = {w: [v for v in words if _near(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= times * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


def _check(spark, texts, min_length=3, times=2):
    # The second doc_id column clashes in all but its case; a null text and an empty one are odd rows.
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, word long")
    got = spelling.spelling_groups(docs, min_length, 2, times).collect()
    assert len(got) == len({r.word for r in got})
    want = _expected(texts, min_length, times)
    assert {r.word: tuple(r)[1:] for r in got} == want
    return want


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(5)
    # Three letters, one of them accented, give many near words; made up for this test.
    words = ["".join(rng.choice("abÉ") for _ in range(rng.randint(3, 7))) for _ in range(300)]
    want = _check(spark, [" ".join(rng.choices(words, k=40)) for _ in range(30)] + [None, "", "Ab-abA_ABA"])
    assert sum(n_near for *_, n_near, _ in want.values()) > 200


def test_forms_are_followed_to_the_last(spark):
    # Each word is one letter from the next and half as frequent; the long ones share 3000 letters.
    long = "x" * 1500 + "abc" * 500
    texts = ["kitten " * 2 + "kittes " * 4 + "kitses " * 8 + "bitses " * 16 + "bitse " * 32] + [f"{long} {long}d {long}d"] * 2
    want = _check(spark, texts)
    assert want["kitten"][1] == "bitse" and want[long][0] == long + "d"


def test_no_words(spark):
    _check(spark, [None, "", "12 !"])
    assert spelling.spelling_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
