"""The hash tree against one built level by level in plain Python."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopbeam.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string"


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_hash("".join(last[i : i + 16])) for i in range(0, len(last), 16)])
    return levels


def _siblings(levels, i):
    found = []
    for level in levels[:-1]:
        first = i // 16 * 16
        found += ["".join(level[first:i]), "".join(level[i + 1 : first + 16])]
        i //= 16
    return found


def _expected(rows, received):
    """Per row: leaf, subroot, root, digest of the proof, root that the received text leads to."""
    sources = {}
    for row in rows:
        sources.setdefault(row[3], []).append((row[0], _leaf(*row[:5]), _leaf(row[0], received(row[1]), *row[2:5])))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _levels([leaf for _, leaf, _ in sorted(sources[s], key=lambda x: (x[0] is not None, x))]) for s in names}
    top = _levels([trees[s][-1][0] for s in names])
    for place, s in enumerate(names):
        for i, (doc_id, leaf, folded) in enumerate(sorted(sources[s], key=lambda x: (x[0] is not None, x))):
            path = _siblings(trees[s], i) + _siblings(top, place)
            for before, after in zip(path[::2], path[1::2]):
                folded = _hash(before + folded + after)
            root = top[-1][0]
            yield doc_id, leaf, trees[s][-1][0], root, _hash("".join(path)), folded, folded == root


@pytest.mark.parametrize("block_levels", [2, 3])
def test_tree_matches_plain_python(spark, block_levels):
    # Blocks are small, so that few rows need several layers of them.
    # Made-up rows: a large source, one of a single row, one without a name, repeated rows, nulls.
    rows = [(i, f"Text {i}", "en", "big", i, "x") for i in range(300)]
    rows += [(900 + i, "Same", None, f"s{i}", None, "x") for i in range(20)]
    rows += [(950, "É", "fr", None, 1, None), (951, None, None, None, None, None), (952, "", "fr", "", 0, "")]
    rows += [(7, "Text 7", "en", "big", 7, "x"), (None, "A", "en", "big", 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = merkle.checked(docs, F.regexp_replace("text", "1", "one"), block_levels).collect()
    want = list(_expected(rows, lambda t: t and t.replace("1", "one")))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert 0 < sum(r.verified for r in got) < len(rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert merkle.checked(docs, F.col("text")).count() == 0


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
def test_every_node_has_its_own_address(levels):
    at = np.concatenate([merkle.address(k, np.arange(16**k), levels) for k in range(levels)])
    assert sorted(at) == list(range(merkle.tree_size(levels)))
