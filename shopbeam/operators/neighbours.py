"""Neighbours of items by the users they share, and the items these recommend to each user.

A few busy users meet nearly all items, so nearly all pairs of items share
somebody. Counting them as rows would fill the disks. Here items are dealt into
blocks, and a task counts all pairs between two blocks in memory, a strip of
items at a time. Only each item's closest others leave it. What is shuffled
are the users of every item, once for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopbeam.operators.topk import top_n_per_group

BLOCKS = 8
BLOCK_ITEMS = 1 << 15
# Pairs that a task counts or ranks at once.
STRIP = 1 << 22
# Users whose items are multiplied as a matrix; the pairs of all others are listed.
MATRIX_USERS = 1024
# A matrix does about so many multiplications in the time of listing one pair.
LISTING_COST = 256
USER_GROUPS = 24
GROUP_CLICKS = 1 << 22
TABLE_ROWS = 1 << 23

NEIGHBOUR = "item bigint, other bigint, similarity double"


def _places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _pieces(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes sum to ``limit`` at most, or that hold a single larger one."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield slice(start, stop)
        start = stop


def _best(group: np.ndarray, score: np.ndarray, item: np.ndarray, n: int) -> np.ndarray:
    """Places of each group's ``n`` highest scores, compared by 9 decimals, then by the smaller item."""
    order = np.lexsort((item, -np.floor(score * 1e9 + 0.5), group))
    group = group[order]
    return order[np.arange(len(group)) - np.searchsorted(group, group) < n]


class _Block:
    """Items with their users, numbered within a task."""

    def __init__(self, items: np.ndarray, sizes: np.ndarray, users: np.ndarray, n_users: int):
        self.items, self.sizes, self.users = items, sizes, users
        self.starts = np.cumsum(sizes) - sizes
        self.rows = np.repeat(np.arange(len(items)), sizes)
        self.per_user = np.bincount(users, minlength=n_users)

    def matrix(self, column: np.ndarray, width: int) -> np.ndarray:
        """Ones where an item has a user with a column."""
        found = np.zeros((len(self.items), width), "float32")
        held = column[self.users] >= 0
        found[self.rows[held], column[self.users[held]]] = 1
        return found


def _closest(block: _Block, others: _Block, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` items of ``others`` most similar to each item of ``block``."""
    width = len(others.items)
    pairs = block.per_user * others.per_user
    busy = np.flatnonzero(pairs * LISTING_COST > len(block.items) * width)
    busy = busy[np.argsort(-pairs[busy])][:MATRIX_USERS]
    column = np.full(len(pairs), -1)
    column[busy] = np.arange(len(busy))
    left, right = block.matrix(column, len(busy)), others.matrix(column, len(busy)).T
    by_user = others.rows[np.argsort(others.users, kind="stable")]
    first = np.cumsum(others.per_user) - others.per_user
    weight = (1 / np.sqrt(others.sizes)).astype("float32")
    step = max(1, STRIP // width)
    for low in range(0, len(block.items), step):
        high = min(low + step, len(block.items))
        shared = left[low:high] @ right
        held = slice(block.starts[low], block.starts[high - 1] + block.sizes[high - 1])
        users, rows = block.users[held], block.rows[held] - low
        listed = column[users] < 0
        users, rows = users[listed], rows[listed]
        for piece in _pieces(others.per_user[users], STRIP):
            lengths = others.per_user[users[piece]]
            met = by_user[_places(first[users[piece]], lengths)]
            np.add.at(shared.reshape(-1), np.repeat(rows[piece], lengths) * width + met, np.float32(1))
        if block is others:
            shared[np.arange(high - low), np.arange(low, high)] = 0
        # The k-th best of some others is a lower limit; few of the rest reach it.
        rough = shared * weight
        some = rough[:, :: max(1, min(16, width // (4 * k)))]
        limit = np.partition(some, -k, axis=1)[:, -k] if some.shape[1] > k else np.zeros(high - low, "float32")
        row, other = np.nonzero((rough >= limit[:, None] * np.float32(0.99999)) & (shared > 0))
        sizes = block.sizes[low + row].astype("float64") * others.sizes[other]
        similarity = shared[row, other] / np.sqrt(sizes)
        best = _best(row, similarity, others.items[other], k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.items[low + row[best]]), pa.array(others.items[other[best]]), pa.array(similarity[best])],
            ["item", "other", "similarity"],
        )


def cosine_neighbours(clicked: DataFrame, k: int, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """For each item the ``k`` others with the highest cosine of their sets of users, if above 0.

    ``clicked`` has distinct rows of ``user`` and ``item``. Similarities are compared by 9
    decimals; ties go to the smaller item.
    """
    items = clicked.where("user is not null").groupBy("item").agg(F.collect_list("user").alias("users"))
    count = clicked.agg(F.approx_count_distinct("item")).first()[0]
    blocks = max(BLOCKS, -(-count // block_items))
    block, other = F.pmod(F.hash("item"), F.lit(blocks)), F.col("_other")
    tiles = (
        items.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other"))
        .select(F.least("block", other).alias("low"), F.greatest("block", other).alias("high"), "block", "item", "users")
        .repartition(2 * blocks * blocks, "low", "high")
    )

    def closest(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        names, numbers = np.unique(pc.list_flatten(tile["users"]).to_numpy(), return_inverse=True)
        sizes = pc.list_value_length(tile["users"]).to_numpy().astype("int64")
        item, place = tile["item"].to_numpy(), tile["block"].to_numpy()
        sides = []
        for b in np.unique(place):
            own = place == b
            sides.append(_Block(item[own], sizes[own], numbers[np.repeat(own, sizes)], len(names)))
        if tile["low"][0] == tile["high"][0]:
            found = _closest(sides[0], sides[0], k)
        elif len(sides) == 2:
            found = (batch for pair in (sides, sides[::-1]) for batch in _closest(*pair, k))
        else:
            found = iter(())
        schema = pa.schema([("item", pa.int64()), ("other", pa.int64()), ("similarity", pa.float64())])
        return pa.Table.from_batches(found, schema)

    found = tiles.groupBy("low", "high").applyInArrow(closest, NEIGHBOUR)
    best = top_n_per_group(found, ["item"], [F.round("similarity", 9).desc(), F.col("other").asc()], k)
    return best.drop("rank")


def _recommended(clicks: pa.Table, table: pa.Table, n: int) -> Iterator[pa.RecordBatch]:
    """Each user's ``n`` best others of ``table`` by the summed similarity to clicked items."""
    users = clicks["user"].combine_chunks().dictionary_encode(null_encoding="encode")
    user, item = users.indices.to_numpy().astype("int64"), clicks["item"].to_numpy()
    order = np.argsort(user, kind="stable")
    user, item = user[order], item[order]
    order = np.argsort(table["item"].to_numpy(), kind="stable")
    names, others = np.unique(table["other"].to_numpy(), return_inverse=True)
    others, similarity = others[order], table["similarity"].to_numpy()[order]
    items, starts, lengths = np.unique(table["item"].to_numpy()[order], return_index=True, return_counts=True)

    def found(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(among, values), len(among) - 1)
        return at, among[at] == values

    at, known = found(item, items)
    sizes = np.where(known, lengths[at], 0)
    first = np.flatnonzero(np.diff(user, prepend=-1))
    ends = np.append(first[1:], len(user))
    for piece in _pieces(np.add.reduceat(sizes, first), STRIP):
        part = slice(first[piece][0], ends[piece][-1])
        places = _places(starts[at[part]], sizes[part])
        own, itself = found(item[part], names)
        # A clicked item is no candidate: its score falls below all others.
        key = np.concatenate([
            np.repeat(user[part], sizes[part]) * len(names) + others[places], (user[part] * len(names) + own)[itself],
        ])
        value = np.concatenate([similarity[places], np.full(itself.sum(), -np.inf)])
        keys, group = np.unique(key, return_inverse=True)
        score = np.bincount(group, value, len(keys)).astype("float64")
        keys, score = keys[score > 0], score[score > 0]
        best = _best(keys // len(names), score, keys % len(names), n)
        yield pa.RecordBatch.from_arrays(
            [users.dictionary.take(pa.array(keys[best] // len(names))), pa.array(names[keys[best] % len(names)]),
             pa.array(score[best])],
            ["user", "item", "score"],
        )


def recommended_items(clicked: DataFrame, neighbours: DataFrame, n: int, table_rows: int = TABLE_ROWS) -> DataFrame:
    """For each user the ``n`` items not clicked yet that are most similar, in sum, to those clicked.

    A task scores a group of users on a part of the items. So the many
    (user, item) scores stay in it, and only the best are shuffled.
    """
    groups = max(USER_GROUPS, -(-clicked.count() // GROUP_CLICKS))
    parts = -(-neighbours.count() // table_rows) or 1

    def every(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    cells = ["users", "part"]
    clicks = clicked.select("*", F.pmod(F.hash("user"), F.lit(groups)).alias("users"), every(parts).alias("part"))
    table = neighbours.select("*", F.pmod(F.hash("other"), F.lit(parts)).alias("part"), every(groups).alias("users"))

    def recommended(clicks: pa.Table, table: pa.Table) -> pa.Table:
        found = _recommended(clicks, table, n) if len(clicks) and len(table) else ()
        return pa.Table.from_batches(found, pa.schema([("user", pa.int64()), ("item", pa.int64()), ("score", pa.float64())]))

    tasks = 2 * groups * parts
    scores = (
        clicks.repartition(tasks, *cells).groupBy(*cells)
        .cogroup(table.repartition(tasks, *cells).groupBy(*cells))
        .applyInArrow(recommended, "user bigint, item bigint, score double")
    )
    return top_n_per_group(scores, ["user"], [F.round("score", 9).desc(), F.col("item").asc()], n)
