"""Syncmer anchors against a plain reading of their definition."""

from __future__ import annotations

import random
import re
import struct

import pytest
import xxhash

from tidewater.llm import fingerprints

ENDS = re.compile(r"(?is)[^\W\d_bejkqvwxz]*.", re.ASCII)


def _signed(h: int) -> int:
    return h - (1 << 64) if h >> 63 else h


def _anchors(text: str) -> list[tuple[int, int, int]]:
    units = ENDS.findall(text)
    hashes = [_signed(xxhash.xxh64(u.encode(), seed=42).intdigest()) for u in units]
    if 0 < len(units) < 4:
        return [(0, len(text), _signed(xxhash.xxh64(text.encode(), seed=42).intdigest()))]
    out = []
    for i in range(len(units) - 3):
        run = hashes[i:i + 4]
        if min(run) in (run[0], run[-1]):
            h = 42
            for value in run:
                h = xxhash.xxh64(struct.pack("<q", value), seed=h).intdigest()
            out.append((len("".join(units[:i])), len("".join(units[i:i + 4])), _signed(h)))
    return out


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    # Made-up texts: without spaces, without an e, with repeats, other scripts, and some longer than a block of units.
    rng = random.Random(5)
    letters = "".join(rng.choices("abcdfghijklmnopqrstuvwxyz", k=600))
    words = " ".join("".join(rng.choices("etaoinshrdluE", k=rng.randint(1, 9))) for _ in range(3000))
    return {1: letters, 2: "xyz" + letters, 3: words, 4: None, 5: "", 6: "hi", 7: "a" * 5000, 8: "naïve 東京😀 text\n" * 30,
            9: words[5000:9000], 10: words}


def test_anchors_stand_where_a_plain_reading_finds_them(spark, texts):
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id int, text string, position int")
    got = sorted(map(tuple, fingerprints.anchor_positions(docs).collect()))
    assert got == sorted((i, *a) for i, t in texts.items() for a in _anchors(t or ""))


def test_a_passage_keeps_its_anchors_at_any_offset(spark, texts):
    docs = spark.createDataFrame([(i, texts[i]) for i in (1, 2)], "doc_id int, text string")
    found = {1: set(), 2: set()}
    for row in fingerprints.anchor_positions(docs).collect():
        found[row.doc_id].add((row.position - 3 * (row.doc_id == 2), row.anchor))
    assert len(found[1]) > 40 and found[1] <= found[2]


def test_likeness_is_the_share_of_common_smallest_anchors(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    rows = fingerprints.compare_with_edits(docs, 3).collect()
    smallest = {i: sorted({a for *_, a in _anchors(t or "")})[:64] for i, t in texts.items()}
    after = dict(zip(sorted(texts, reverse=True), [*sorted(texts, reverse=True)[1:], max(texts)], strict=True))

    def likeness(a, b):
        lowest = sorted({*a, *b})[:64]
        return len({*lowest} & {*a} & {*b}) / len(lowest) if lowest else 1.0

    assert len(rows) == len(texts)
    for r in rows:
        text, following = texts[r.doc_id] or "", texts[after[r.doc_id]] or ""
        third = len(text) // 3
        edited = sorted({a for *_, a in _anchors(text[:len(text) - third] + following[:third])})[:64]
        assert r.near_next == pytest.approx(likeness(smallest[r.doc_id], smallest[after[r.doc_id]]))
        assert r.near_edited == pytest.approx(likeness(smallest[r.doc_id], edited))
