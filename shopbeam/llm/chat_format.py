"""Formats conversations for chat training, with a mask on what the model shall learn to say.

A turn reads ``<s>role[INST]text[/INST]</s>``. Control strings inside roles and
texts get a backslash after their first character, and one more where
backslashes stand there already, so the original always comes back.

Turns are assembled column by column: numpy adds up the lengths of marks,
roles and texts, and copies each column at once to its places in one buffer,
which becomes the Arrow column that is written.

Turns are dealt out by ranges of (conv_id, turn), so a conversation may span
several tasks and rows; the rows know their order. Equal turns are ordered
by role and text. Null roles and texts are formatted as empty ones, and the
rows of a null conv_id are one conversation. Other columns are ignored; an
empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BEGIN, SAYS, SAID, END = "<s>", "[INST]", "[/INST]", "</s>"
LEARNED_ROLE = "assistant"
# Control strings by all but their first character, which one or more backslashes may follow.
_CONTROL = r"(<)(\\*)(/?s>)|(\[)(\\*)(/?INST\])"
_ESCAPED = re.compile(r"([<\[])\\(\\*(?:/?s>|/?INST\]))")
# A longer conversation is written in several rows of about so many bytes.
ROW_BYTES = 16_000_000
# Bytes copied with one set of indices.
COPY_BYTES = 4_000_000

FORMATTED = "conv_id long, piece long, whole boolean, text string, mask array<struct<start: int, end: int>>"
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escaped(texts: pa.Array) -> pa.Array:
    """The texts with a backslash put into every control string; nulls become empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    return pc.replace_substring_regex(texts, _CONTROL, r"\1\4\\\2\5\3\6")


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and where each value starts in them, with the end of the last."""
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), starts


def scatter(out: np.ndarray, places: np.ndarray, column: pa.Array) -> None:
    """Copies each value of ``column`` to its place in ``out``."""
    data, starts = _bytes(column)
    lengths = np.diff(starts)
    # Cut where enough bytes have come together, to keep the indices small.
    cuts = np.searchsorted(starts, np.arange(starts[0], starts[-1], COPY_BYTES))
    for first, last in zip(cuts, [*cuts[1:], len(lengths)]):
        if starts[last] - starts[first] > 2 * COPY_BYTES:  # there is a very long value
            for i in range(first, last):
                out[places[i] : places[i] + lengths[i]] = data[starts[i] : starts[i + 1]]
            continue
        source = np.arange(starts[first], starts[last])
        out[source + np.repeat(places[first:last] - starts[first:last], lengths[first:last])] = data[source]


def assemble(turns: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """All turns as one buffer: its bytes, where turns start in it, and where their texts start and end."""
    roles, texts = (escaped(turns[c].combine_chunks()) for c in ("role", "text"))
    size = {mark: len(mark.encode()) for mark in (BEGIN, SAYS, SAID, END)}
    role_sizes, text_sizes = (np.diff(_bytes(c)[1]).astype(np.int64) for c in (roles, texts))
    ends = np.cumsum(role_sizes + text_sizes + sum(size.values()))
    starts = np.concatenate([[0], ends])
    role_places = starts[:-1] + size[BEGIN]
    text_places = role_places + role_sizes + size[SAYS]
    text_ends = text_places + text_sizes
    out = np.empty(starts[-1], np.uint8)
    for mark, places in ((BEGIN, starts[:-1]), (SAYS, role_places + role_sizes), (SAID, text_ends), (END, text_ends + size[SAID])):
        out[places[:, None] + np.arange(size[mark])] = np.frombuffer(mark.encode(), np.uint8)
    scatter(out, role_places, roles)
    scatter(out, text_places, texts)
    return out, starts, text_places, text_ends


def _formatted(turns: pa.Table, first: bool, last: bool, piece: int) -> pa.RecordBatch:
    """One row per conversation of ``turns``, which are in order."""
    out, starts, text_places, text_ends = assemble(turns)
    ids = turns["conv_id"].combine_chunks()
    codes = pc.fill_null(pc.rank(ids, "ascending", tiebreaker="dense"), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    heads = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    bounds = np.concatenate([heads, [len(codes)]])
    learned = pc.fill_null(pc.equal(turns["role"], LEARNED_ROLE), False).combine_chunks().to_numpy(zero_copy_only=False)
    offsets = starts[bounds]
    base = np.repeat(offsets[:-1], np.diff(bounds))
    spans = pa.StructArray.from_arrays(
        [pa.array((text_places - base)[learned], pa.int32()), pa.array((text_ends - base)[learned], pa.int32())],
        names=["start", "end"],
    )
    masks = np.concatenate([[0], np.cumsum(learned)])[bounds]
    n = len(heads)
    whole = np.ones(n, bool)
    # Those at the edges may go on in a neighbouring row or task.
    whole[0] &= not first
    whole[-1] &= not last
    return pa.RecordBatch.from_arrays([
        ids.take(pa.array(heads)),
        pa.array(piece + np.arange(n), pa.int64()),
        pa.array(whole),
        pa.Array.from_buffers(pa.string(), n, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out)]),
        pa.ListArray.from_arrays(pa.array(masks, pa.int32()), spans),
    ], names=["conv_id", "piece", "whole", "text", "mask"])


def _format(row_bytes: int):
    """Formats a task's sorted turns, holding the last conversation back until its end is seen."""
    def format_turns(batches):
        piece = TaskContext.get().partitionId() << 33
        held, first = None, True
        for batch in batches:
            for part in _slices(batch, row_bytes):
                held = pa.concat_tables([held, part]) if held is not None else part
                ids = held["conv_id"].to_pylist()
                cut = next((i for i in range(len(ids) - 1, 0, -1) if ids[i - 1] != ids[i]), 0)
                if not cut and held.nbytes < row_bytes:
                    continue
                last = not cut
                row = _formatted(held.slice(0, cut or len(ids)).combine_chunks(), first, last, piece)
                piece += len(row)
                first = last
                held = held.slice(cut) if cut else None
                yield row
        if held is not None:
            yield _formatted(held.combine_chunks(), first, True, piece)

    return format_turns


def _slices(batch: pa.RecordBatch, row_bytes: int):
    """The batch in parts of a few turns where texts are long, so that none outgrows a buffer."""
    step = max(1, int(len(batch) * row_bytes / max(batch.nbytes, 1)))
    for i in range(0, len(batch), step):
        yield pa.Table.from_batches([batch.slice(i, step)])


def write_formatted(turns: DataFrame, path: str, row_bytes: int = ROW_BYTES) -> None:
    """Writes the conversations of ``turns`` (conv_id, turn, role, text) to a new folder ``path``."""
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    sorted_turns = turns.select("conv_id", "turn", "role", "text").repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    sorted_turns.mapInArrow(_format(row_bytes), FORMATTED).write.parquet(path)


def read_formatted(spark: SparkSession, path: str) -> DataFrame:
    """One row per conversation, or several of a long one in the order of ``piece``.

    ``mask`` holds the byte ranges of ``text`` that count for the loss; ``whole``
    says that a row surely is its whole conversation.
    """
    return spark.read.schema(FORMATTED).parquet(path)


def parsed(text: str):
    """The (role, text) of every turn of a formatted text."""
    for turn in text.split(END)[:-1]:
        role, said = turn[len(BEGIN) :].split(SAYS)
        yield unescaped(role), unescaped(said[: -len(SAID)])


class _Digest:
    """What is known of a conversation after some of its rows."""

    def __init__(self):
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n = self.chars = self.learned_chars = 0

    def add(self, text: str, mask) -> None:
        for role, said in parsed(text):
            self.turns.update(f"{role}\n{said}\n".encode())
            self.n += 1
        data = text.encode()
        for span in mask:
            said = unescaped(data[span["start"] : span["end"]].decode())
            self.learned.update(said.encode())
            self.learned_chars += len(said)
        self.chars += len(text)

    def row(self, conv_id) -> tuple:
        return (conv_id, self.n, self.turns.hexdigest(), self.learned_chars, self.learned.hexdigest(), self.chars)


def _digests(batches):
    """Digests of conversations whose rows follow each other."""
    names = [c.split()[0] for c in DIGESTS.split(", ")]
    current, digest = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if digest is None or row["conv_id"] != current:
                done += [digest.row(current)] if digest else []
                current, digest = row["conv_id"], _Digest()
            digest.add(row["text"], row["mask"])
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) if i in (2, 4) else pa.array(c, pa.int64()) for i, c in enumerate(zip(*done))], names=names)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([v]) if i in (2, 4) else pa.array([v], pa.int64()) for i, v in enumerate(digest.row(current))], names=names)


def digests(formatted: DataFrame) -> DataFrame:
    """Number, length and SHA-256 of each conversation's turns and of its text under the mask, read from the files.

    Whole conversations are digested where they lie. Only rows of those that
    may have others are brought together and put in order.
    """
    apart = formatted.where("not whole").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return formatted.where("whole").mapInArrow(_digests, DIGESTS).unionByName(apart.mapInArrow(_digests, DIGESTS))
