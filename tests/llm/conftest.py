"""Small made-up documents with the odd rows that real corpora hold."""

from __future__ import annotations

import random

import pytest

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(rnd: random.Random, words: int) -> str:
    """Made-up text of random syllables."""
    syllables = ["ka", "lo", "mi", "ten", "ra", "su", "vel", "no", "é", "dri"]
    return " ".join("".join(rnd.choices(syllables, k=rnd.randint(1, 4))) for _ in range(words))


@pytest.fixture()
def make_docs(spark):
    def make(rows: list[tuple[int | None, str | None]]):
        return spark.createDataFrame([(i, t, "en", "made up", None) for i, t in rows], DOC_SCHEMA)

    return make


@pytest.fixture()
def odd_rows() -> list[tuple[int | None, str | None]]:
    """Null ids and texts, empty and blank texts, repeated rows and ids, and a very long text."""
    rnd = random.Random(3)
    text = prose(rnd, 80)
    return [(1, text), (1, text), (2, None), (3, ""), (4, " \n\t "), (None, text), (None, None), (5, prose(rnd, 40)),
            (5, prose(rnd, 30)), (6, prose(rnd, 30_000)), (7, "x" * 100_000), (8, "one"), (9, "one")]
