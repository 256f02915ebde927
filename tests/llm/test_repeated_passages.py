"""Removal of repeated strings against a count of all strings."""

import random
from collections import Counter

import pytest

from ledgerlens.llm.repeated_passages import equal_windows, without_repeats


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    n = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    found = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if n[d[i : i + length]] > 1:
                gone |= set(range(i, i + length))
        found.append(bytes(b for i, b in enumerate(d) if i not in gone))
    return found


def test_equal_windows_are_found_by_backward_extension():
    rng = random.Random(1)
    for length in (8, 20):
        for _ in range(20):
            pieces = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 60))) for _ in range(12)]
            first, n = equal_windows(pieces, length)
            count = Counter(p[i : i + length] for p in pieces for i in range(len(p) - length + 1))
            windows = [p[i : i + length] for p in pieces for i in range(len(p) + 1)]
            for place, w in enumerate(windows):
                assert first[place] == -1 if len(w) < length else n[place] == count[w]


@pytest.mark.parametrize("blocks", [{}, {"block_bytes": 500, "block_pieces": 2}])
def test_kept_text_matches_brute_force(spark, blocks):
    """Passages in many texts, copies, periodic and short texts, nulls; blocks of a few pieces too."""
    rng = random.Random(2)
    words = [f"{w}{i}" for i in range(60) for w in ("fox", "é", "漢字")]
    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))
    passage = text(30)
    texts = [f"{text(rng.randint(0, 20))} {passage[rng.randint(0, 9):]} {text(20)}" for _ in range(25)]
    texts += [texts[0]] * 3 + [None, "", "x" * 300, "ab" * 100, text(400), passage[:59], passage[:61]]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id int, text string, repeats string")
    found, name = without_repeats(docs, length=60, **blocks)
    rows = sorted(found.collect(), key=lambda r: r.doc_id)
    assert name != "repeats" and [r.text for r in rows] == texts
    assert [bytes(r[name].kept) for r in rows] == brute(texts, 60)
    for r in rows:
        assert len(r[name].kept) == len((r.text or "").encode()) - sum(s.end - s.start for s in r[name].spans)
    assert without_repeats(docs.limit(0), length=60)[0].collect() == []
