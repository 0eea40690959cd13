"""SimHash near-duplicates, found with Gray-ordered hierarchical indexes.

A document's fingerprint takes the majority of each bit over the hashes of its
word shingles. Fingerprints that differ in few bits are linked, and links are
followed to components.

Two fingerprints at most three bits apart agree in three of six bit blocks. For
every choice of three blocks, these are put in front and the fingerprints sorted
by Gray rank, which puts similar bit patterns side by side. Ranges of that order go
to separate tasks, each of which indexes its range: a node holds the bits that all
fingerprints below it share. Pairs of nodes descend together; a pair is dropped
once its shared bits differ in the blocks in front, or in more bits than allowed,
and joined by one link once all of its bits cannot differ too much.

More than ``BLOCK`` fingerprints that agree in the same three blocks are cut into
parts, and pairs of parts are indexed in separate tasks. Each task returns a
forest of links, never all pairs.

Defined results for odd rows:

* null, empty and wordless texts have fingerprint zero and are linked like any
  other; texts shorter than a shingle are one shingle;
* exact copies share a fingerprint and meet as one;
* rows that share a doc_id are each judged by their own text;
* a component of documents that all lack an id has a null component_id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopbeam.llm.common import staged, text_key
from shopbeam.llm.components import component_labels

SEED = 42
# Bit blocks of a fingerprint: start and width.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
# Every choice of three blocks.
CHOICES = tuple(combinations(BLOCKS, 3))
# Fingerprints of one group that a task compares with as many others.
BLOCK = 2048
FANOUT = 8
# Fingerprints in one index, as far as those that agree in the blocks in front allow.
RANGE = 32_768
# Rows that one call compares, over several large groups.
BATCH = 100_000
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text over shingles of ``shingle`` words, A-Z in lower case."""
    words = _WORD.findall((text or "").encode().lower())
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(line, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle])).tolist()
    digest = xxhash.xxh64_intdigest
    codes = [digest(line[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist())]
    ones = np.zeros(64, np.int64)
    codes = np.array(codes, np.uint64)
    for part in range(0, len(codes), 65536):
        ones += np.unpackbits(codes[part : part + 65536].byteswap().view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int(np.packbits(2 * ones > len(codes)).view(">u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, text_key and ``fingerprint`` (a signed long with the 64 bits) of every document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            codes = np.array([fingerprint(t, shingle) for t in b["text"]], np.uint64)
            yield b[["doc_id", "text_key"]].assign(fingerprint=codes.view(np.int64))

    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    return rows.mapInPandas(run, "doc_id long, text_key long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def gray_index(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of (shared mask, shared bits) over Gray-sorted codes, leaves first, one root last."""
    levels = [(np.full(len(codes), ~np.uint64(0)), codes)]
    while len(levels[-1][1]) > 1:
        mask, bits = levels[-1]
        at = np.arange(0, len(bits), FANOUT)
        every, some = np.bitwise_and.reduceat(bits, at), np.bitwise_or.reduceat(bits, at)
        shared = np.bitwise_and.reduceat(mask, at) & ~(every ^ some)
        levels.append((shared, every & shared))
    return levels


def close_links(left: np.ndarray, right: np.ndarray, distance: int, equal: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Links (positions in left, in right) that connect all codes within ``distance`` bits
    that agree in the bits of the mask ``equal``.

    Codes are Gray-sorted. Where all codes below two nodes must be within the
    distance, each is linked to the other node's first code only.
    """
    a, b = gray_index(left), gray_index(right)
    top = max(len(a), len(b))
    a, b = ([*x, *[x[-1]] * (top - len(x))] for x in (a, b))
    i, j = np.zeros(1, np.int64), np.zeros(1, np.int64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for level in range(top - 1, -1, -1):
        if left is right:
            i, j = i[i <= j], j[i <= j]
        (mask_a, bits_a), (mask_b, bits_b) = a[level], b[level]
        shared = mask_a[i] & mask_b[j]
        differ = (bits_a[i] ^ bits_b[j]) & shared
        agree = (differ & np.uint64(equal)) == 0
        i, j, shared, differ = i[agree], j[agree], shared[agree], differ[agree]
        apart = np.bitwise_count(differ)
        free = np.bitwise_count(~shared)
        i, j, sure = i[apart <= distance], j[apart <= distance], (apart + free)[apart <= distance] <= distance
        size = FANOUT**level
        found.extend(_star(i[sure], j[sure], size, len(left), len(right)))
        i, j = i[~sure], j[~sure]
        if level:
            i, j = _children(i, j, a, b, level)
    rows = [np.concatenate(x) if found else np.zeros(0, np.int64) for x in zip(*found)] or [np.zeros(0, np.int64)] * 2
    return rows[0], rows[1]


def _children(i: np.ndarray, j: np.ndarray, a: list, b: list, level: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of the children of each pair of nodes."""

    def below(nodes: np.ndarray, index: list) -> np.ndarray:
        if len(index[level][1]) == len(index[level - 1][1]):  # a shorter index repeats its root
            return np.where(np.arange(FANOUT) == 0, nodes[:, None], len(index[level - 1][1]))
        return nodes[:, None] * FANOUT + np.arange(FANOUT)

    x = np.repeat(below(i, a), FANOUT, axis=1).ravel()
    y = np.tile(below(j, b), FANOUT).ravel()
    there = (x < len(a[level - 1][1])) & (y < len(b[level - 1][1]))
    return x[there], y[there]


def _star(i: np.ndarray, j: np.ndarray, size: int, n: int, m: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between the codes below nodes i and j: all to the other side's first."""
    for x, y in zip((i * size).tolist(), (j * size).tolist()) if size > 1 else ():
        across = np.arange(y, min(y + size, m))
        yield np.full(len(across), x), across
        down = np.arange(x + 1, min(x + size, n))
        yield down, np.full(len(down), y)
    if size == 1:
        yield i, j


def forest(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the first node that the links (i, j) connect it to."""
    top = np.arange(n)
    while True:
        least = np.minimum(top[i], top[j])
        new = top.copy()
        np.minimum.at(new, top[i], least)
        np.minimum.at(new, top[j], least)
        new = new[new]
        if np.array_equal(new, top):
            return top
        top = new


def _moved(codes: np.ndarray, chosen: tuple[tuple[int, int], ...]) -> np.ndarray:
    """``codes`` with the ``chosen`` bit blocks in front of the others."""
    out = np.zeros_like(codes)
    for start, width in (*chosen, *(b for b in BLOCKS if b not in chosen)):
        out = (out << np.uint64(width)) | ((codes >> np.uint64(start)) & np.uint64((1 << width) - 1))
    return out


def _ranked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per fingerprint and choice of blocks: its Gray rank with these in front, and ``head``, the rank's part for them."""
    for b in batches:
        codes = b["fingerprint"].to_numpy(np.int64).view(np.uint64)
        for number, chosen in enumerate(CHOICES):
            # With the first bit turned, signed numbers keep the order of the ranks.
            rank = (gray_rank(_moved(codes, chosen)) ^ np.uint64(1 << 63)).view(np.int64)
            head = rank >> (64 - sum(width for _, width in chosen))
            yield pd.DataFrame({"choice": np.int32(number), "head": head, "rank": rank, "fingerprint": b["fingerprint"]})


def linked_fingerprints(codes: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within ``distance`` bits.

    ``codes`` has one column, fingerprint, without repeats. ``distance`` is at
    most three, for which three of the six blocks must agree.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be 0 to 3")
    ranked = codes.mapInPandas(_ranked, "choice int, head long, rank long, fingerprint long")
    sizes = ranked.groupBy("choice", "head").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    dense = staged(sizes, "large-fingerprint-groups")
    ranges = ranked.join(dense, ["choice", "head"], "left_anti").repartitionByRange("choice", "head")
    ranges = ranges.sortWithinPartitions("choice", "rank").select("choice", "head", "fingerprint")
    links = ranges.mapInPandas(lambda batches: range_links(batches, distance), "a long, b long")
    return links.unionByName(_dense_links(ranked.join(dense, ["choice", "head"]), dense, distance))


def range_links(batches: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Links within a range of Gray-sorted fingerprints, from an index over every ``RANGE`` of them.

    An index ends where the blocks in front change, so none of their groups is cut.
    """
    held = pd.DataFrame({"choice": [], "head": [], "fingerprint": []}, dtype=np.int64)
    for b in batches:
        held = pd.concat([held, b], ignore_index=True)
        while len(held) > RANGE + BLOCK:
            choice, head = held["choice"].to_numpy(), held["head"].to_numpy()
            new = np.flatnonzero((choice[1:] != choice[:-1]) | (head[1:] != head[:-1])) + 1
            end = int(new[np.searchsorted(new, RANGE)])
            yield _indexed(held[:end], distance)
            held = held[end:]
    yield _indexed(held, distance)


def _indexed(rows: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Links between the ``rows`` of each choice of blocks."""
    found = [np.zeros((2, 0), np.int64)]
    for choice, part in rows.groupby("choice"):
        codes = part["fingerprint"].to_numpy(np.int64).view(np.uint64)
        front = sum(((1 << width) - 1) << start for start, width in CHOICES[int(choice)])
        top = forest(len(codes), *close_links(codes, codes, distance, front))
        tied = top != np.arange(len(codes))
        found.append(np.stack((codes[tied], codes[top[tied]])).view(np.int64))
    a, b = np.concatenate(found, axis=1)
    return pd.DataFrame({"a": a, "b": b})


def _dense_links(members: DataFrame, dense: DataFrame, distance: int) -> DataFrame:
    """Links within groups of more than ``BLOCK`` fingerprints: each is cut into parts that meet pair by pair."""
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    rows = dense.agg(F.sum(F.col("n") * parts)).first()[0] or 0
    part = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    dealt = members.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    group = F.xxhash64("choice", "head", F.least("part", "other"), F.greatest("part", "other"))
    dealt = dealt.select(
        F.pmod(group, F.lit(rows // BATCH + 1)).alias("batch"),
        group.alias("group"),
        (F.col("part") <= F.col("other")).alias("low"),
        (F.col("part") >= F.col("other")).alias("high"),
        "fingerprint",
    )
    return dealt.groupBy("batch").applyInPandas(lambda rows: batch_links(rows, distance), "a long, b long")


def batch_links(rows: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Links between the two parts that meet in each group of ``rows``."""
    found = [np.zeros((2, 0), np.int64)]
    for _, group in rows.groupby("group"):
        codes = group["fingerprint"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(gray_rank(codes))
        codes, low, high = codes[order], group["low"].to_numpy(bool)[order], group["high"].to_numpy(bool)[order]
        left = codes[low]
        right = left if (low & high).all() else codes[~low]
        i, j = close_links(left, right, distance) if len(left) and len(right) else (np.zeros(0, np.int64),) * 2
        both = left if left is right else np.concatenate((left, right))
        top = forest(len(both), i, j if left is right else j + len(left))
        tied = top != np.arange(len(both))
        found.append(np.stack((both[tied], both[top[tied]])).view(np.int64))
    a, b = np.concatenate(found, axis=1)
    return pd.DataFrame({"a": a, "b": b})


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id, the smallest doc_id
    reachable over links of at most ``distance`` differing bits, and text_key."""
    return components(docs, shingle, distance).drop("component")


def components(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``near_duplicates`` with ``component``, which tells components apart even where ids are null or repeat."""
    prints = staged(with_fingerprints(docs, shingle), "fingerprints")
    codes = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    labels = staged(component_labels(linked_fingerprints(codes.select("fingerprint"), distance)), "fingerprint-labels")
    labels = labels.withColumnRenamed("node", "fingerprint")
    linked = codes.join(labels, "fingerprint")
    heads = linked.groupBy("label").agg(F.min("first").alias("head"))
    linked = staged(linked.join(heads, "label").select("fingerprint", "label", "head"), "linked-fingerprints")
    # Documents of unlinked fingerprints only share them with exact copies.
    named = codes.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("head", "first").alias("component_id"), F.coalesce("label", "fingerprint").alias("component")
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_key", "component"
    )
