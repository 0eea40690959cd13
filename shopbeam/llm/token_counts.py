"""Token counts by a finite-state transducer compiled from a byte-level BPE vocabulary.

The transducer reads a word symbol by symbol. Its state is what the rest of
the word can still change: the longest ending that begins some token, and the
token and count at each place in it. A transition is annotated with the number
of tokens it adds. Transitions are compiled when a word first needs them, which
visits few of the states the whole vocabulary has.

Texts are cut where white space follows a word. There the machine is back in its
start state, so a piece's map of states is a plain number, and maps compose by
adding. Equal words are looked up once per batch of texts, and equal pieces of
them are read once per worker.

Defined results for odd rows: a null or empty text has no bytes and no tokens;
special strings inside a text count as the tokenizer's default has them, one
token each; repeated rows are counted alike.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space and the word after it, by Unicode's white space (Python adds \x1c to \x1f).
# A comma or full stop after a letter or digit also ends a word.
_PIECE = re.compile(r"[^\S\x1c-\x1f]*(?:[^\W_]+(?=[,.])|[\S\x1c-\x1f]+)|[^\S\x1c-\x1f]+")
# Texts with a blank beside other white space, where cutting at every blank would split a run of it.
_SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_RUN = f" [{_SPACE}]|[{_SPACE}] "
# One word of the pre-tokenizer: Latin letters, with or without accents.
_SIMPLE = re.compile(r" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+")
# Transitions and pieces that a worker remembers before it starts anew.
REMEMBERED = 400_000
REMEMBERED_PIECES = 600_000


class Transducer:
    """Counts the tokens of one pre-tokenized word (in the vocabulary's byte symbols)."""

    def __init__(self, model, vocabulary: dict[str, int]) -> None:
        self._tokenize = model.tokenize
        self._tokens = vocabulary
        self._begins = {t[:n] for t in vocabulary for n in range(1, len(t) + 1)}
        self._fits = functools.lru_cache(REMEMBERED)(self._stand_together)
        self._reset()

    def _reset(self) -> None:
        # A state's content: its ending, and for each place in it the last token and the count up
        # to there. Its moves: the tokens added and the next state's moves, by symbol.
        start = ("", ("",), (0,))
        self._start: dict[str, tuple[int, dict]] = {}
        self._moves = {start: self._start}
        self._contents = {id(self._start): start}

    def _stand_together(self, left: str, right: str) -> bool:
        """Whether the tokenizer splits the two tokens' joined text into just these tokens."""
        return not left or [t.value for t in self._tokenize(left + right)] == [left, right]

    def _compile(self, state: dict, symbol: str) -> tuple[int, dict]:
        ending, tokens, counts = self._contents[id(state)]
        ending += symbol
        for start in range(len(ending)):
            last = ending[start:]
            if last in self._tokens and self._fits(tokens[start], last):
                break
        else:
            raise ValueError(f"the vocabulary has no token for {symbol!r}")
        added = counts[start] + 1
        tokens, counts = (*tokens, last), (*(c - added for c in counts), 0)
        while ending and ending not in self._begins:
            ending, tokens, counts = ending[1:], tokens[1:], counts[1:]
        new = (ending, tokens, counts)
        if new not in self._moves:
            self._moves[new] = {}
            self._contents[id(self._moves[new])] = new
        state[symbol] = move = (added, self._moves[new])
        return move

    def count(self, word: str) -> int:
        if len(self._moves) > REMEMBERED:
            self._reset()
        state, total = self._start, 0
        for symbol in word:
            added, state = state.get(symbol) or self._compile(state, symbol)
            total += added
        return total


class Symbols(dict):
    """The vocabulary's byte symbols of each character, by its code point."""

    def __init__(self, split) -> None:
        super().__init__()
        self._split = split

    def __missing__(self, code: int) -> str:
        self[code] = symbols = self._split(chr(code))[0][0]
        return symbols


class PieceCounts(dict):
    """Token counts of text pieces, worked out when first asked for."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._symbols = Symbols(self._split)
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self._transducer = Transducer(tokenizer.model, tokenizer.get_vocab(with_added_tokens=False))

    def __missing__(self, piece: str) -> int:
        if _SIMPLE.fullmatch(piece):
            self[piece] = n = self._transducer.count(piece.translate(self._symbols))
            return n
        plain = self._special.split(piece)
        n = len(plain) - 1 + sum(self._transducer.count(w) for part in plain if part for w, _ in self._split(part))
        self[piece] = n
        return n

    def of(self, text: str) -> int:
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        return sum(map(self.__getitem__, _PIECE.findall(text)))

    def of_all(self, texts: pa.Array) -> np.ndarray:
        """The token count of each text; none for a null."""
        texts = pc.fill_null(texts, "")
        runs = pc.match_substring_regex(texts, _RUN).to_numpy(zero_copy_only=False)
        totals = np.zeros(len(texts), dtype=np.int64)
        totals[runs] = [self.of(t) for t in texts.filter(pa.array(runs)).to_pylist()]
        if not runs.all():
            words = pc.split_pattern(texts.filter(pa.array(~runs)), " ")
            sizes = pc.list_value_length(words).to_numpy()
            starts = np.cumsum(sizes) - sizes
            coded = words.flatten().dictionary_encode()
            values, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
            # All words but a text's first have their blank before them.
            counts = np.array([self.of(f" {w}") for w in values], dtype=np.int64)[codes]
            counts[starts] = [self.of(values[code]) for code in codes[starts]]
            totals[~runs] = np.add.reduceat(counts, starts)
        return totals


@functools.lru_cache(2)
def piece_counts(path: str) -> PieceCounts:
    """One table per worker process and vocabulary file."""
    return PieceCounts(path)


def n_tokens(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of ``text``; a null text has none."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(piece_counts(tokenizer_file).of_all(texts))

    return count(text)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens, and over_limit (n_tokens > ``limit``).

    ``tokenizer_file`` is a byte-level BPE in the tokenizers library's JSON
    format, readable at the same path on every executor.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens(F.col("text"), tokenizer_file).alias("n_tokens"))
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)
