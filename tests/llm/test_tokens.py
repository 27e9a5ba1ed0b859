"""Token files and packing keep every id of every text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm.packing import Packer, pack_documents
from ledgerlens.llm.tokens import Encoder, default_tokenizer, encoder


@pytest.mark.parametrize("text", [
    "two  spaces   three", "tab\t y  end  ", "<|endoftext|> as text", "don't stop, we'll. 12,5 3.4, àé. ñ.", "a\0b c",
    "   ", " lead", "中文 字. кот,", "\n \n \n x ", "a\nb.\nC d\n\ne", "x" * 300 + " y", "|a|b| c; d: e!"])
def test_chunks_encode_like_whole_texts(text):
    own = encoder(default_tokenizer())
    assert np.frombuffer(own.encode(text), "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


def test_texts_cut_together_encode_like_whole_texts(monkeypatch):
    texts = ["don't stop, we'll. 'tis a.b,c", "", None, "a\nb.\nC d\n", "two  spaces", "x\u00a0 y", "<|endoftext|>, no", "é, ñ. …,a!", "a\0b",
             " lead trail ", "\n", "word***word, 3.4, x-ray (it's) кот, 中文。", "last word", "."]
    monkeypatch.setattr("ledgerlens.llm.tokens.SLICE_BYTES", 40)
    own = Encoder(default_tokenizer())
    expected = [own.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    for array in (pa.array(texts), pa.array(["first", *texts]).slice(1)):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in own.encode_all(array)] == expected
    assert list(own.encode_all(pa.array([], pa.string()))) == []


def test_words_of_many_texts_are_looked_up_once():
    looked_up = []

    class Counting(Encoder):
        def __getitem__(self, chunk):
            looked_up.append(chunk)
            return super().__getitem__(chunk)

    assert len(list(Counting(default_tokenizer()).encode_all(pa.array(["the same words, the same words."] * 100)))) == 100
    assert len(looked_up) < 20


def test_packing_loses_nothing_and_pads_nothing():
    rng, packer, sequences = np.random.default_rng(2), Packer(64), []
    docs = [rng.integers(0, 9, n) for n in [*rng.integers(0, 200, 300), 64, 128, 1]]
    for i, ids in enumerate(docs):
        sequences += packer.add(i, ids)
    sequences += packer.close()
    pieces = sorted((p.doc_id, p.start, p.ids.tolist()) for s in sequences for p in s)
    for i, ids in enumerate(docs):
        assert [x for d, _, part in pieces if d == i for x in part] == ids.tolist()
    lengths = [sum(len(p.ids) for p in s) for s in sequences]
    assert all(n == 64 or n & (n - 1) == 0 for n in lengths)


def test_best_level_minimises_the_sum_of_squares():
    rng = np.random.default_rng(3)
    for _ in range(200):
        packer, n = Packer(16), int(rng.integers(1, 16))
        packer.counts[1:16] = rng.integers(0, 4, 15)

        def cost(level, packer=packer, n=n):
            counts = packer.counts.copy()
            counts[level] -= level > 0
            if level + n < 16:
                counts[level + n] += 1
            return (counts[1:] ** 2).sum()

        levels = [h for h in range(17 - n) if h == 0 or packer.counts[h]]
        assert cost(packer.best_level(n)) == min(map(cost, levels))


def test_packed_documents_are_complete(make_docs, odd_rows):
    rows = pack_documents(make_docs(odd_rows), default_tokenizer()).collect()
    total = sum(len(encoder(default_tokenizer()).encode(t)) // 4 + 1 for _, t in odd_rows)
    assert sum(r["length"] for r in rows) == total
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    for (s, o, n), (t, p, _) in zip(places, places[1:], strict=False):
        assert p == (o + n if s == t else 0)


def test_ids_stay_right_when_kept_chunks_are_replaced():
    small = Encoder(default_tokenizer(), max_chunks=5)
    texts = [" ".join(f"word{i % k} plain, text{i}" for i in range(30)) for k in (1, 3, 7)] * 2
    for text in [*texts, "", None]:
        ids = small.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(small.encode(text), "<u4").tolist() == ids
    assert len(small) <= 5 and len(small.older) <= 5
