"""Links between fingerprints made up for the tests, against a comparison of all pairs."""

import numpy as np
import pandas as pd
import pytest

from shopbeam.llm import simhash


def components(n, i, j):
    return simhash.forest(n, np.asarray(i, np.int64), np.asarray(j, np.int64)).tolist()


def all_pairs(codes, distance):
    apart = np.bitwise_count(codes[:, None] ^ codes[None, :])
    return components(len(codes), *np.nonzero(apart <= distance))


@pytest.mark.parametrize("distance", [0, 3])
def test_links_equal_a_comparison_of_all_pairs(spark, distance):
    rng = np.random.default_rng(distance)
    loose = rng.integers(0, 1 << 64, 1000, dtype=np.uint64)
    near = loose[:600].copy()
    for _ in range(4):  # up to four bits: some within the distance, some beyond it
        near ^= np.uint64(1) << rng.integers(0, 64, len(near), dtype=np.uint64)
    # More than a part's worth that agree in the first 33 bits.
    dense = rng.integers(0, 1 << 31, simhash.BLOCK + 500, dtype=np.uint64) << np.uint64(33)
    codes = np.unique(np.concatenate((loose, near, dense, np.array([0, 2**64 - 1], np.uint64))))
    rows = spark.createDataFrame([(x,) for x in codes.view(np.int64).tolist()], "fingerprint long")
    place = {x: at for at, x in enumerate(codes.view(np.int64).tolist())}
    links = [(place[r["a"]], place[r["b"]]) for r in simhash.linked_fingerprints(rows, distance).collect()]
    found = components(len(codes), *zip(*links)) if links else list(range(len(codes)))
    assert found == all_pairs(codes, distance)


def test_an_index_never_cuts_a_group():
    rng = np.random.default_rng(5)
    codes = np.unique(rng.integers(0, 1 << 64, 9000, dtype=np.uint64) & ~np.uint64(0xFFFF0))
    pairs = np.concatenate((codes, codes ^ np.uint64(0x10)))
    frame = pd.DataFrame({"fingerprint": pairs.view(np.int64)})
    ranked = pd.concat(simhash._ranked(iter([frame]))).sort_values(["choice", "rank"])
    batches = (ranked[at : at + 7000] for at in range(0, len(ranked), 7000))
    links = pd.concat(simhash.range_links(batches, 3))
    found = {frozenset(x) for x in links[["a", "b"]].to_numpy().tolist()}
    assert all(frozenset(x) in found for x in zip(codes.view(np.int64).tolist(), (codes ^ np.uint64(0x10)).view(np.int64).tolist()))
