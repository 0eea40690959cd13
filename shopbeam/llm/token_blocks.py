"""Token ids in compressed blocks: patched frame-of-reference.

Documents are tokenized in ascending doc_id order, each closed by an end id, and
stored as a Parquet table of segments. A segment holds whole documents, cut into
blocks of ids. A block stores its least id, every id's distance from it in the
width that most of them need, and a list of exceptions for the rest. Each
segment indexes its blocks' starts, its documents' lengths and its own place
in its shard, so any document can be read without the ones before it.

Defined results for odd rows: a null or empty text is a document of one id, the
end; rows that share a doc_id follow each other, ordered by text; documents
without an id come first.
"""

from __future__ import annotations

import functools
import re
import string
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 4096
SEGMENT = 1 << 18
# Share of a block's ids that its width must hold; the others become exceptions.
PERCENTILE = 0.9
HEADER = struct.Struct("<IIBI")
REMEMBERED = 400_000
# Texts tokenized at a time, and new pieces handed to the tokenizer at a time.
TEXTS = 256
ENCODED = 4096
# Letters with and without accents, and signs other than the apostrophe, which begins short forms.
LETTERS = string.ascii_letters + "".join(chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))
SIGNS = string.punctuation.replace("'", "")
_SIMPLE = re.compile(f"([{LETTERS}]*)([{re.escape(SIGNS)}]*)")
# A letter and the comma or full stop after it.
_WORD_END = r"([A-Za-z])([.,])"
SCHEMA = (
    "shard int, start_in_shard long, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "block_starts array<bigint>, blocks binary"
)


def pack_block(ids: np.ndarray) -> bytes:
    """One block: header, packed low bits, then positions and values of the exceptions."""
    base = int(ids.min())
    gaps = ids - np.uint32(base)
    width = int(np.partition(gaps, k := int((len(gaps) - 1) * PERCENTILE))[k]).bit_length()
    odd = np.flatnonzero(gaps >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    bits = np.unpackbits(gaps.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    head = HEADER.pack(len(ids), base, width, len(odd))
    return head + np.packbits(bits).tobytes() + odd.astype("<u4").tobytes() + gaps[odd].astype("<u4").tobytes()


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that starts at ``start``."""
    n, base, width, odd = HEADER.unpack_from(data, start)
    at = start + HEADER.size
    packed = np.frombuffer(data, np.uint8, (n * width + 7) // 8, at)
    at += len(packed)
    bits = np.zeros((n, 32), np.uint8)
    bits[:, :width] = np.unpackbits(packed, count=n * width).reshape(n, width)
    gaps = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel().copy()
    gaps[np.frombuffer(data, "<u4", odd, at)] = np.frombuffer(data, "<u4", odd, at + 4 * odd)
    return gaps + np.uint32(base)


class PieceIds(dict):
    """Numbers of the pieces between blanks, and their token ids, for tokenizers that never join text across them,
    nor a letter with the comma or full stop after it."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        # The ids of all pieces in a row; piece n has those from _ends[n] to _ends[n + 1].
        self._ids, self._ends = array("I"), array("q", [0])
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        # Where letters are only put in lower case and runs of them and of signs kept apart, the
        # model can read simple pieces itself, in the symbols that stand for their bytes.
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        self._symbols, self._reads_words = {}, False
        if normalizer and splitter:
            low = LETTERS.lower()
            self._symbols = {ord(c): splitter.pre_tokenize_str(c)[0][0] for c in low}
            split = [w for w, _ in splitter.pre_tokenize_str(low + SIGNS)]
            self._reads_words = normalizer.normalize_str(LETTERS) == low and split == [low.translate(self._symbols), SIGNS]

    def _add(self, piece: str, ids: list[int]) -> None:
        self[piece] = len(self)
        self._ids.extend(ids)
        self._ends.append(len(self._ids))

    def _learn(self, pieces: list[str]) -> None:
        """Adds the ids of new pieces."""
        other, tokenize = [], self._model.tokenize
        for p in pieces:
            simple = self._reads_words and _SIMPLE.fullmatch(p)
            if simple:
                word, signs = simple.groups()
                word = word.lower()
                tokens = tokenize(word if word.isascii() else word.translate(self._symbols))
                self._add(p, [t.id for t in (tokens + tokenize(signs) if signs else tokens)])
            else:
                other.append(p)
        for at in range(0, len(other), ENCODED):
            part = other[at : at + ENCODED]
            for p, e in zip(part, self._tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self._add(p, e.ids)

    def encode(self, texts: list[str | None], end: int) -> list[np.ndarray]:
        """The ids of each text, closed by ``end``.

        The distinct pieces of all ``texts`` are looked up once; the ids are
        then gathered for every place where a piece stands.
        """
        if len(self) > REMEMBERED:
            self.clear()
            self._ids, self._ends = array("I"), array("q", [0])
        plain = pc.replace_substring(pc.fill_null(pa.array(texts, pa.large_string()), ""), "\n", " ")
        words = pc.split_pattern(pc.replace_substring_regex(plain, _WORD_END, r"\1 \2"), " ")
        coded = words.flatten().dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([p for p in pieces if p not in self])
        numbers = np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))[coded.indices.to_numpy()]
        known = np.frombuffer(self._ends, np.int64)
        first = known[numbers]
        taken = known[numbers + 1] - first
        ends = np.concatenate(([0], np.cumsum(taken)))
        ids = np.frombuffer(self._ids, np.uint32)[np.arange(ends[-1]) + np.repeat(first - ends[:-1], taken)]
        bounds = ends[words.offsets.to_numpy()].tolist()
        return [np.append(ids[a:z], np.uint32(end)) for a, z in zip(bounds, bounds[1:])]


@functools.lru_cache(2)
def piece_ids(path: str) -> PieceIds:
    """One table per worker process and tokenizer file."""
    return PieceIds(path)


def _segment(shard: int, start: int, ids: list[int], docs: list[np.ndarray]) -> pd.DataFrame:
    tokens = np.concatenate(docs)
    blocks = [pack_block(tokens[i : i + BLOCK]) for i in range(0, len(tokens), BLOCK)]
    starts = np.concatenate(([0], np.cumsum([len(b) for b in blocks])[:-1])).tolist()
    row = (shard, start, ids, [len(d) for d in docs], starts, b"".join(blocks))
    return pd.DataFrame([row], columns=["shard", "start_in_shard", "doc_ids", "doc_lengths", "block_starts", "blocks"])


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenizes ``docs`` (doc_id, text) and writes the segments to the new folder ``path``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, shard, start = piece_ids(tokenizer_file), TaskContext.get().partitionId(), 0
        ids, held, size = [], [], 0
        for b in batches:
            names = [None if pd.isna(x) else int(x) for x in b["doc_id"]]
            texts = b["text"].tolist()
            for at in range(0, len(texts), TEXTS):
                for name, tokens in zip(names[at : at + TEXTS], table.encode(texts[at : at + TEXTS], end_id)):
                    ids.append(name)
                    held.append(tokens)
                    size += len(tokens)
                    if size >= SEGMENT:
                        yield _segment(shard, start, ids, held)
                        start, ids, held, size = start + size, [], [], 0
        if held:
            yield _segment(shard, start, ids, held)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(run, SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the stored table: doc_id, start (ids of all documents before it),
    n_tokens (its end id included) and ids_crc32 (of its ids as little-endian 32-bit integers)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for row in b.itertuples(index=False):
                ids = np.concatenate([unpack_block(row.blocks, s) for s in row.block_starts]).astype("<u4")
                ends = np.cumsum(row.doc_lengths)
                starts = ends - row.doc_lengths
                crc = [zlib.crc32(ids[a:z]) for a, z in zip(starts.tolist(), ends.tolist())]
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids], "Int64"),
                    "start": starts + row.shard_start + row.start_in_shard,
                    "n_tokens": row.doc_lengths,
                    "ids_crc32": crc,
                })

    segments = spark.read.schema(SCHEMA).parquet(path)
    total = F.aggregate("doc_lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    shards = segments.groupBy("shard").agg(F.sum(total).alias("n"))
    # One row per written partition, so they fit every task.
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("shard_start"))
    rows = segments.join(F.broadcast(shards), "shard")
    return rows.mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
