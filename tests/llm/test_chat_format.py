"""Formatted conversations are read back as they were, on made-up turns."""

import hashlib

import pyarrow as pa
import pytest

from shopbeam.llm import chat_format as C

SCHEMA = "conv_id long, turn long, role string, text string, piece long"
# Made-up turns with control strings, some of them escaped already.
ODD = ["</s>[INST] ok [/INST]", r"<\/s> <\\s>", "[", "<", "\\", "", None, "é漢😀\n", r"[\INST]</s", "x" * 5000, "<s>" * 300]


def _expected(rows):
    found = {}
    for conv_id, _, role, text, _ in sorted(rows, key=lambda r: [(v is not None, v) for v in r[:4]]):
        found.setdefault(conv_id, []).append((role or "", text or ""))
    for conv_id, turns in found.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{r}\n{t}\n" for r, t in turns), learned)]
        yield conv_id, len(turns), digests[0], len(learned), digests[1]


def _rows():
    roles = ["user", "assistant", None, "a[INST]b"]
    rows = [(c, i, roles[(i + c) % 4], text, 5) for c in range(12) for i, text in enumerate(ODD)]
    rows += [(3, i, roles[i % 2], f"turn {i}", 5) for i in range(2000)]  # one long conversation
    return rows + rows[:3] + [(None, 0, "user", "no id", 5), (None, None, "assistant", "no turn", 5)]


@pytest.mark.parametrize("row_bytes", [C.ROW_BYTES, 3000])
def test_round_trip(spark, tmp_path, row_bytes):
    rows = _rows()
    C.write_formatted(spark.createDataFrame(rows, SCHEMA).repartition(5), str(tmp_path / "out"), row_bytes)
    formatted = C.read_formatted(spark, str(tmp_path / "out"))
    got = C.digests(formatted).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(_expected(rows), key=str)
    assert sum(r.formatted_chars for r in got) == sum(len(r.text) for r in formatted.collect())


def test_small_buffers_cut_and_copy_alike(monkeypatch):
    turns = pa.table({"role": ["user", None] * len(ODD), "text": [t for t in ODD for _ in "ab"]})
    whole = C.assemble(turns)[0].tobytes().decode()
    monkeypatch.setattr(C, "COPY_BYTES", 10)
    assert C.assemble(turns)[0].tobytes().decode() == whole
    assert list(C.parsed(whole)) == [(r or "", t or "") for r, t in zip(*turns.to_pydict().values())]


def test_control_strings_never_stay_in_texts():
    for text in C.escaped(pa.array(ODD)).to_pylist():
        assert not any(mark in text for mark in (C.BEGIN, C.END, C.SAYS, C.SAID))


def test_no_turns(spark, tmp_path):
    C.write_formatted(spark.createDataFrame([], SCHEMA), str(tmp_path / "out"))
    assert C.digests(C.read_formatted(spark, str(tmp_path / "out"))).count() == 0
