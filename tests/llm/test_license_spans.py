"""Licence spans against plain searches, on texts made up for the tests."""

import random

import pytest

from shopbeam.llm import license_spans
from shopbeam.llm.license_spans import Templates, scan, templates

TEXTS = dict(templates())


@pytest.fixture(scope="module")
def known():
    return Templates(templates())


def found(text, known):
    *_, labels, score, spans = scan(text, known, license_spans.PHRASES)
    return labels, [(s["license"], s["first"], s["last"]) for s in spans]


def test_every_licence_is_found_whole(known):
    for name, text in templates():
        *_, labels, score, spans = scan(f"made up code {text} more code", known, license_spans.PHRASES)
        assert name.split("_")[0] in labels.split(",") and score == 1
        assert spans[0]["first"] == 3 and spans[0]["license"].split("_")[0] == name.split("_")[0]


def test_licence_without_its_opening(known):
    body = TEXTS["mit"][TEXTS["mit"].index("The above") :]
    assert found(f"int main {body}", known)[0] == "mit"


def test_part_of_a_licence_with_changed_words_beside_another(known):
    part = TEXTS["gpl_2"].split()[1500:1700]
    part[60] = part[130] = "changed"
    labels, spans = found(" ".join(part) + " middle " + TEXTS["isc"], known)
    assert labels == "gpl,isc" and [s[0] for s in spans] == ["gpl_2", "isc"]
    assert spans[0][2] < spans[1][1]


@pytest.mark.parametrize("text", [None, "", "it is not released under the MIT-like license", "as is, without warranty of any kind"])
def test_mere_mentions_get_no_label(text, known):
    assert found(text, known) == ("", [])


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(60):
        named = tuple((str(i), " ".join(rng.choices("abc", k=rng.randint(3, 12)))) for i in range(3))
        known = Templates(named)
        words = rng.choices("abcd", k=40)
        codes = [known.codes.get(w.encode(), 0) for w in words]
        runs = {r for a, z in known.stretches(license_spans.np.array(codes)) for r in known.runs(codes[a:z], a)}
        expected = set()
        ends = [max(n for n in range(e + 1) if any(inside(words[e - n : e], t.split()) for _, t in named)) for e in range(41)]
        for end, n in enumerate(ends):
            if n >= license_spans.LEAST_RUN and (end == 40 or ends[end + 1] <= n):
                run = words[end - n : end]
                for i, (_, text) in enumerate(named):
                    t = text.split()
                    expected |= {(i, p + n, end, n) for p in range(len(t) - n + 1) if t[p : p + n] == run}
        assert runs == expected


def inside(part, words):
    return not part or any(words[i : i + len(part)] == part for i in range(len(words)))
