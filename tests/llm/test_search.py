"""Nearest neighbours, benchmark leaks and personal data on made-up rows."""

from __future__ import annotations

import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, personal_data
from ledgerlens.llm.decontamination import drop_contaminated, leaked_items
from ledgerlens.llm.nearest import build_index, search_index, usable_vectors

from .conftest import prose


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((600, 16))
    vectors[100:200] = vectors[100]  # a large group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (None, [1.0] * 16),
           (1004, [1.0, 2.0]), (1005, [2.0, 1.0]), rows[0]]
    usable = usable_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"))
    index = build_index(usable, 6)
    found = search_index(index, usable.where("vec_id % 20 = 0 or vec_id = 1004"), 5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 20):
        cosines = unit @ unit[query]
        cosines[query] = -2
        best = np.lexsort((np.arange(600), -np.round(cosines, 12)))[:5]
        own = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [rank for rank, _ in own] == [1, 2, 3, 4, 5]
        hits += len({v for _, v in own} & set(best.tolist()))
    assert hits >= 0.9 * 150
    assert [r["vec_id"] for r in found if r["query_id"] == 1004] == [1005]
    assert build_index(usable.limit(0), 6).count() == 0


def test_equal_cosines_go_to_the_smallest_ids(spark):
    rng = np.random.default_rng(6)
    base, others = rng.standard_normal(16), rng.standard_normal((300, 16))
    # Copies scaled by powers of two, their ids in no order of scale.
    rows = [(1000 - i, (base * 2.0 ** (i * 7 % 60 - 30)).tolist()) for i in range(60)]
    rows += [(2000 + i, v.tolist()) for i, v in enumerate(others)] + [(5000, (base * 3).tolist())]
    usable = usable_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    found = search_index(build_index(usable, 6), usable.where("vec_id in (941, 990)"), 5).collect()
    for query, best in ((941, [942, 943, 944, 945, 946]), (990, [941, 942, 943, 944, 945])):
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == best


def longest_common(a: list[str], b: list[str]) -> tuple[float, float]:
    """Greatest share of ``a``, and of its last quarter, in common subsequences with ``b``."""
    def length(x):
        row = [0] * (len(b) + 1)
        for word in x:
            above = row[:]
            for j, other in enumerate(b):
                row[j + 1] = above[j] + 1 if word == other else max(above[j + 1], row[j])
        return row[-1] / len(x)
    return length(a), length(a[-max(len(a) // 4, 1):])


def test_leaks_agree_with_a_search_of_all_stretches(make_docs, spark):
    rnd = random.Random(21)
    items = [prose(rnd, rnd.randint(8, 30)) for _ in range(25)]
    texts = []
    for i in range(120):
        words = rnd.choice(items).split()
        for at in rnd.sample(range(len(words)), int(len(words) * rnd.random() * 0.6)):
            words[at] = prose(rnd, 1)
        texts.append(f"{prose(rnd, rnd.randint(0, 50))} {' '.join(words)} {prose(rnd, rnd.randint(0, 50))}")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r["doc_id"], x["item_id"]) for r in leaked_items(make_docs(list(enumerate(texts))), benchmark).collect() for x in r["leaks"]}
    close, anywhere = set(), set()
    for i, text in enumerate(texts):
        words = text.split()
        for k, item in enumerate(map(str.split, items)):
            if not longest_common(item, words)[0] >= 0.7:
                continue
            anywhere.add((i, k))
            if any(min(share - 0.7, answer - 0.75) >= 0 for share, answer in
                   (longest_common(item, words[at:at + len(item)]) for at in range(len(words)))):
                close.add((i, k))
    assert len(close) > 40
    assert close <= found <= anywhere


def test_many_items_take_several_passes(make_docs, spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 3)
    monkeypatch.setattr(decontamination, "PASS_BLOCKS", 2)
    rnd = random.Random(22)
    items = [prose(rnd, 12) for _ in range(20)]
    docs = make_docs([(i, f"{prose(rnd, 20)} {t}") for i, t in enumerate(items)])
    docs = docs.withColumn("leaks", F.lit("mine")).withColumn("LEAKS_", F.lit(1))
    benchmark = spark.createDataFrame(list(enumerate(items[:15])), "item_id bigint, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.dtypes == docs.dtypes
    assert {(r["doc_id"], r["leaks"]) for r in kept.collect()} == {(i, "mine") for i in range(15, 20)}


def test_leaks_are_found_and_clean_documents_stay(spark, make_docs, odd_rows):
    rnd = random.Random(8)
    items = [prose(rnd, n) for n in (15, 30, 60)]
    changed = [" ".join("other" if k % 7 == 6 else w for k, w in enumerate(t.split())) for t in items]
    clean = [(i, prose(rnd, 200)) for i in range(10, 60)]
    leaky = [(100 + i, f"{prose(rnd, 50)} {t} {prose(rnd, 30)}") for i, t in enumerate(items + changed)]
    docs = make_docs(clean + leaky + odd_rows)
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (None, "x")], "item_id bigint, text string")
    found = {(r["doc_id"], x["item_id"]) for r in leaked_items(docs, benchmark).collect() for x in r["leaks"]}
    assert found == {(100 + i, i % 3) for i in range(6)}
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(clean) + len(odd_rows)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_items_without_an_id_are_found(spark, make_docs):
    rnd = random.Random(15)
    item = prose(rnd, 20)
    docs = make_docs([(1, f"{prose(rnd, 30)} {item}"), (2, prose(rnd, 50))])
    benchmark = spark.createDataFrame([(None, item)], "item_id bigint, text string")
    assert {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in leaked_items(docs, benchmark).collect()} == {1: [None], 2: []}


def test_short_and_reworded_items_are_found(spark, make_docs):
    rnd = random.Random(13)
    items = [prose(rnd, n) for n in [*range(3, 13), *range(16, 41)] * 4]
    told = []
    for k, item in enumerate(items):
        words = item.split()
        # Longer items have 20 to 30% of their words changed, few of them in the answer.
        changed = int(len(words) * (0.2, 0.25, 0.3)[k % 3]) if len(words) > 12 else 0
        for at in rnd.sample(range(len(words) * 3 // 4), changed):
            words[at] = f"other{at}"
        told.append(" ".join(words))
    docs = make_docs([(i, f"{prose(rnd, rnd.randint(20, 60))} {t} {prose(rnd, 30)}") for i, t in enumerate(told)])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r["doc_id"], x["item_id"]) for r in leaked_items(docs, benchmark).collect() for x in r["leaks"]}
    assert found == {(i, i) for i in range(len(items))}


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda d, m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda d, m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda d, m: 12 <= len(d) <= 19 and personal_data.passes_luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda d, m: 9 <= len(d) <= 15),
}


def test_rule_spans_match_plain_patterns():
    rnd = random.Random(9)
    # Made-up fragments of addresses and numbers, glued together at random.
    parts = ["a@b.c", "@", ".", "x.y@mail-1.example.com", "%", "_", "10.0.0.1", "256.1.1.1", "1.2.3.4.5", " ", "-", "é",
             "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999", "+", "12", "007", "\n", "word", "("]
    for _ in range(3000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 9)))
        want = [(*m.span(), kind) for kind, (pattern, good) in RULES.items() for m in re.finditer(pattern, text)
                if good(re.sub("[^0-9]", "", m[0]), m[0])]
        assert personal_data.rule_spans(text) == sorted(want, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_luhn():
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


def made_up_secrets(rnd: random.Random, n: int) -> list[tuple[str, str]]:
    """Texts with one made-up credential each, in several notations, and the credential."""
    forms = ["see https://a.example/?token={}&lang=en now", '{{"password":"{}","id":7}}', "login password={} ok", "secret : '{}', staple"]
    letters = ["0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"]
    secrets = ["".join(rnd.choices(letters[i % 2], k=rnd.randint(8, 24))) for i in range(n)]
    return [(f"{prose(rnd, 9)} at 10:30, lang=english, item 4:{i % 9} {forms[i // 2 % 4].format(s)} {prose(rnd, 5)}", s) for i, s in enumerate(secrets)]


def test_trees_find_secrets_in_texts_they_have_not_seen():
    made_up = made_up_secrets(random.Random(31), 1200)
    model = personal_data.fit([t for t, _ in made_up[:800]])
    found = [[text[a:b] for a, b, _, _ in model.spans(text)] for text, _ in made_up[800:]]
    assert sum([s] == f for f, (_, s) in zip(found, made_up[800:], strict=True)) >= 0.98 * 400
    assert model.spans("lang=english at 10:30, ratio 4:3") == []
    # Without training nothing is accepted, whatever its name; other values are proposed too.
    text = "/?sid=ab12cd34ef&token=ab12cd34ef"
    assert personal_data.fit([]).spans(text) == []
    assert (6, 16, 1) in set(personal_data.candidates(text))


def test_telling_parts_late_in_a_long_value_count():
    long = "a" * 300
    rows = personal_data.features(f"x={long} y={long}1B2C3", np.array([(2, 302, 1), (305, 610, 1)]))
    assert rows[0, 1] == 0 and rows[1, 1] > 0 and rows[1, 5] > 0


def test_labels_match_a_comparison_with_every_rule():
    rnd = random.Random(32)
    # Made-up addresses and numbers, glued together at random.
    parts = ["a@b.c", "x.y@mail.example.com", "=", ":", " ", "10.0.0.1", "4111111111111111", "+1 555 010 9999", "k1", ",", "token=", "s3cretvalue"]
    for _ in range(500):
        text = "".join(rnd.choices(parts, k=rnd.randint(1, 25)))
        spans, rules = np.array(list(personal_data.candidates(text)), np.int64).reshape(-1, 3), personal_data.rule_spans(text)
        want = [any(a < end and start < b and b - a >= 0.8 * (end - start) for a, b, _ in rules)
                or personal_data.named_secret(text, start, end) for start, end, _ in spans.tolist()]
        assert not len(spans) or personal_data.seem_private(text, spans, rules).tolist() == want


def test_long_texts_full_of_addresses_train_quickly():
    began = time.monotonic()
    personal_data.fit(["me.1@mail.example.com " * 45_000, "a1=" * 300_000])
    assert time.monotonic() - began < 60


def test_redaction_covers_rules_and_learned_secrets(make_docs, odd_rows):
    rnd = random.Random(10)
    # Made-up credentials.
    secret = ["".join(rnd.choices("0123456789abcdef", k=20)) for _ in range(300)]
    texts = [f"{prose(rnd, 9)} 4. password={s} {prose(rnd, 5)} me.{i}@mail.example.com 12" for i, s in enumerate(secret)]
    docs = make_docs([(20 + i, t) for i, t in enumerate(texts)] + odd_rows)
    cleaned = personal_data.redact_documents(docs)
    assert cleaned.columns == docs.columns
    rows = [r["text"] for r in cleaned.collect()]
    assert len(rows) == len(texts) + len(odd_rows)
    assert sum("[EMAIL]" in (t or "") for t in rows) == 300
    assert sum(any(s in (t or "") for s in secret) for t in rows) <= 15
    assert sorted(map(repr, (t for _, t in odd_rows))) == sorted(repr(t) for t in rows if "[" not in (t or ""))
    assert personal_data.redact_documents(make_docs([])).count() == 0
