"""Licence scan against a search for the phrases word by word."""

from __future__ import annotations

import re

from ledgerlens.llm.licenses import PHRASES, scan_licenses


def expected(text: str | None) -> tuple:
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(fold))
    hits = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
            if words[at:at + len(phrase.split())] == phrase.split()]
    places = [at for at, _ in hits]
    return (len(words), len(hits), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in hits})))


def test_scan_matches_search(make_docs, odd_rows):
    texts = ["All rights reserved. All-Rights\nRESERVED", "cc by cc by", "CC", "by", "cc  by-nc, all rights",
             "general public licence", "GNU General Public License, version 3", "the K rights all rights reserved"]
    rows = odd_rows + [(100 + i, t) for i, t in enumerate(texts)]
    got = sorted((tuple(r)[1:6] for r in scan_licenses(make_docs(rows)).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()), key=repr)
    assert got == sorted((expected(t) for _, t in rows), key=repr)


def test_edited_notice_is_found(make_docs):
    notice = ("Permission is hereby granted, at no cost, free of charge, to any person obtaining a copy of this "
              "software and associated documentation files")
    rows = {r["doc_id"]: r for r in scan_licenses(make_docs([
        (1, notice), (2, "free of charge to any person"), (3, "nothing here")])).collect()}
    assert rows[1]["labels"] == "mit" and rows[1]["score"] >= 0.75
    assert rows[2]["labels"] == rows[3]["labels"] == "" and rows[3]["score"] == 0
    assert scan_licenses(make_docs([])).count() == 0
