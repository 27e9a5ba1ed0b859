"""The compiled transducer counts tokens exactly like the tokenizer itself."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import token_counts
from ledgerlens.llm.token_transducer import TokenCounter, token_counter
from ledgerlens.llm.tokens import default_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(token_counts.word_tokenizer())


def compare(tokenizer, texts):
    counted = np.concatenate(list(token_counter(token_counts.word_tokenizer()).counts(pa.array(texts, pa.string()))))
    expected = [len(e.ids) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    wrong = [(t, int(a), b) for t, a, b in zip(texts, counted, expected, strict=True) if a != b]
    assert not wrong, wrong[:3]


def test_apostrophes_specials_and_rare_characters(tokenizer):
    parts = ["'", "'S", "'s", "t", "re", "ve", "m", "'LL", "d", " ", " ", "a", "E", "é", "é", "İ", "Σ", "ς", "1", "½",
             "中", "-", ".", "\n", "\0", "ß", "ẞ", "K", "\U0001f600", "<|endoftext|>", "<|startoftext|>", "<|", "|>"]
    rnd = random.Random(5)
    compare(tokenizer, ["".join(rnd.choices(parts, k=rnd.randint(0, 12))) for _ in range(20_000)])


def test_every_kind_of_character(tokenizer):
    compare(tokenizer, [f"a{chr(i)}{chr(i)}b" for i in range(1, 0x20000, 3) if not 0xD800 <= i < 0xE000])


def test_words_longer_than_a_chunk(tokenizer):
    rnd = random.Random(6)
    compare(tokenizer, ["".join(rnd.choices("abcdehilnorstuy", k=n)) for n in (127, 128, 129, 5000)]
            + ["x" * 3001, "ab" * 900, "!" * 2001, "=-" * 500, None, ""])


def test_counts_stay_right_after_states_are_forgotten(tokenizer):
    counter = token_counter(token_counts.word_tokenizer())
    counter.transducer.clear()
    compare(tokenizer, ["states are compiled again", "when they are needed"])


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        TokenCounter(default_tokenizer())


def test_report(spark, sf0001, odd, tokenizer):
    for folder in (sf0001, odd):
        texts = sorted(((r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()), key=str)
        rows = sorted(token_counts.document_token_counts(spark, folder, limit=100).collect(), key=lambda r: (str(r.doc_id), r.n_bytes))
        encoded = tokenizer.encode_batch([t for _, t in texts], add_special_tokens=False)
        expected = sorted(((i, len(t.encode()), len(e.ids), len(e.ids) > 100) for (i, t), e in zip(texts, encoded, strict=True)),
                          key=lambda r: (str(r[0]), r[1]))
        assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
