"""Near-duplicate groups and repeated strings against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ledgerlens.llm.components import components
from ledgerlens.llm.near_duplicates import NO_ID, drop_near_duplicates, duplicate_groups
from ledgerlens.llm.repeats import remove_repeats

from .conftest import prose


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return frozenset(tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1))))


def edited(rnd: random.Random, text: str, edits: int) -> str:
    words = text.split()
    for at in rnd.sample(range(len(words)), edits):
        words[at] = prose(rnd, 1) + "x"
    return " ".join(words)


@pytest.mark.parametrize("percent", [85, 80])
def test_groups_match_all_pairs(make_docs, percent):
    rnd = random.Random(4)
    base, common = prose(rnd, 150), prose(rnd, 60)
    texts = [edited(rnd, base, rnd.randint(0, 5)) for _ in range(60)]
    texts += [f"{common} {prose(rnd, 40)}" for _ in range(40)] + [base] * 5 + [prose(rnd, 50) for _ in range(20)]
    rnd.shuffle(texts)
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    got = {r["doc_key"]: (r["n_shingles"], r["root"]) for r in duplicate_groups(make_docs(list(enumerate(texts))), percent).collect()}
    assert got == {i: (len(sets[i]), find(i)) for i in range(len(texts))}


def test_one_of_each_group_stays(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    rows = [(r["doc_id"], r["text"]) for r in kept.collect()]
    text = odd_rows[0][1]
    assert [r for r in rows if r[1] == text] == [(1, text)]
    assert [r[0] for r in rows if r[1] == "one"] == [8]
    # Texts without words all stay.
    assert sum(not (t or "").strip() for _, t in rows) == sum(not (t or "").strip() for _, t in odd_rows)
    assert all(r["root"] < NO_ID for r in duplicate_groups(docs, 85).where("n_shingles > 75 and n_shingles < 77").collect())
    assert drop_near_duplicates(make_docs([])).count() == 0


def test_copies_with_four_fifths_in_common_are_dropped(make_docs):
    rnd = random.Random(14)
    rows = []
    for i in range(0, 40, 2):
        words = prose(rnd, 204).split()
        # 180 of 220 shingles are shared: 82 percent.
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:184] + prose(rnd, 20).split()))]
    assert {r["doc_id"] for r in drop_near_duplicates(make_docs(rows)).collect()} == set(range(0, 40, 2))


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_repeated_strings_match_brute_force(make_docs, odd_rows):
    rnd = random.Random(6)
    shared = [prose(rnd, 20) for _ in range(6)]
    texts = [" ".join(rnd.choices(shared, k=rnd.randint(0, 3)) + [prose(rnd, 30)]) for _ in range(60)]
    rows = [(i, t) for i, t in odd_rows if i not in (6, 7)] + [(20 + i, t) for i, t in enumerate(texts)]
    seen: dict[bytes, float] = {}
    order = {i: float("inf") if i is None else i for i, _ in rows}
    for i, t in rows:
        data = (t or "").encode()
        for at in range(len(data) - 49):
            seen[data[at:at + 50]] = min(seen.get(data[at:at + 50], float("inf")), order[i])
    want = []
    for i, t in rows:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if seen[data[at:at + 50]] < order[i]:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        want.append((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    got = remove_repeats(make_docs(rows), slice_bytes=3000, range_prefixes=100).drop("kept").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert remove_repeats(make_docs([])).count() == 0
