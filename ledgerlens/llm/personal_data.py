"""Personal data and secrets in text: rules plus boosted trees over candidate spans.

Emails, addresses, card and phone numbers follow fixed rules. Other identifiers have no
fixed form, so generators propose every token, value or group of numbers that holds a
digit and every value that is named as a secret, and boosted trees judge each proposal by
its format and its surroundings, its name included. The trees learn from the rules' own
matches, from named values and from a known form of keys; cut-offs are set on documents that
they have not seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.boosting import BoostedTrees, fit_trees
from ledgerlens.llm.features import sample_texts
from ledgerlens.session import limit_batches, table_path

KINDS = ("email", "ip", "card", "phone")
#: Kind of the spans that only the trees select.
LEARNED = "secret"
#: The trees learn from the candidates of at most so many documents.
MAX_TRAIN_DOCS = 5_000
#: Of more candidates than this, a random choice serves for training.
MAX_TRAIN_CANDIDATES = 100_000
#: Features of a candidate, and which of them is its generator.
N_FEATURES, GENERATOR = 16, 14
#: A generator's cut-off keeps at least this precision on documents set aside.
MIN_PRECISION = 0.98

Span = tuple[int, int, str]
SPAN_TYPE = "array<struct<kind: string, start: int, end: int, rule: boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_DIGIT = re.compile(r"[0-9]")
_SPACE = re.compile(r"\s")
_NAMED = re.compile(r"(?:password|passwd|pwd|token|secret|key)[\"']?\s{0,2}[=:]\s{0,2}[\"']?$", re.IGNORECASE)
_ASSIGNED = re.compile(r"[=:]\s{0,2}[\"']?")
_DELIMITER = re.compile(r"[\s&,;\"'()\[\]{}<>]")
_KEY_FORM = re.compile(r"AKIA[A-Z0-9]{16}")


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            end = found.end()
            yield start, end, "email"


def rule_spans(text: str) -> list[Span]:
    """Spans of the fixed rules, each kind leftmost first and without overlaps of its own."""
    spans = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        spans += [(*m.span(), "ip") for m in _IP.finditer(text)
                  if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = _NOT_DIGIT.sub("", m[0])
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append((*m.span(), "card"))
        if "+" in text:
            spans += [(*m.span(), "phone") for m in _PHONE.finditer(text)
                      if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def named_secret(text: str, start: int, end: int) -> bool:
    """Whether a value of some length follows a name such as password or token."""
    return end - start >= 8 and bool(_NAMED.search(text[max(0, start - 16):start]))


def _values(text: str) -> Iterator[tuple[int, int]]:
    """What follows each = or : up to the next delimiter, if it has a digit or is named as a secret."""
    end = right = digit = -1
    for found in _ASSIGNED.finditer(text):
        start = found.end()
        if end < start:
            delimiter = _DELIMITER.search(text, start)
            end = delimiter.start() if delimiter else len(text)
            right = end
            while right > start and text[right - 1] in ".:!?":
                right -= 1
        if digit < start:
            number = _DIGIT.search(text, start)
            digit = number.start() if number else len(text)
        if right > start and (digit < right and not any(map(str.isspace, found[0])) or named_secret(text, start, right)):
            yield start, right


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """Overlapping proposals (start, end, generator) around every digit and of every named secret.

    Generator 0 takes the token between spaces, 1 the values after each = or : up to a
    delimiter and after the token's last one up to its end, and 2 the longest run of numbers
    with single separators.
    """
    values = set(_values(text))
    past = 0
    while digit := _DIGIT.search(text, past):
        at = digit.start()
        start = at
        while start > past and not text[start - 1].isspace():
            start -= 1
        space = _SPACE.search(text, at)
        end = space.start() if space else len(text)
        past = end
        token = text[start:end]
        left = len(token) - len(token.lstrip("\"'([{<,.;:"))
        right = len(token.rstrip("\"')]}>,.;:!?"))
        if right > left:
            yield start + left, start + right, 0
            value = max(token.rfind("=", left, right), token.rfind(":", left, right)) + 1
            if left < value < right:
                values.add((start + value, start + right))
    for start, end in sorted(values):
        yield start, end, 1
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 7:
            yield *found.span(), 2


def features(text: str, spans: np.ndarray) -> np.ndarray:
    """Format of candidates (rows of start, end, generator) and of the characters around them.

    Everything comes from running counts over the text, so long and nested candidates cost no more.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    start, end, generator = spans.T
    n = end - start
    digit = (codes >= 48) & (codes <= 57)
    switch = np.zeros(len(codes), bool)
    switch[1:] = digit[1:] != digit[:-1]
    _, which, counts = np.unique(codes, return_inverse=True, return_counts=True)
    rarity = np.log2(len(codes) / counts)[which]

    def inside(values: np.ndarray, first: np.ndarray = start) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(values)])
        return upto[end] - upto[first]

    digits, upper, lower = inside(digit), inside((codes >= 65) & (codes <= 90)), inside((codes >= 97) & (codes <= 122))
    places = np.flatnonzero(digit)
    first_digit = np.searchsorted(places, start)
    luhn = np.zeros(len(spans), bool)
    for i in np.flatnonzero((digits >= 12) & (digits <= 19)):
        luhn[i] = passes_luhn("".join(map(chr, codes[places[first_digit[i]:first_digit[i] + digits[i]]])))
    assigned = np.concatenate([[0], np.cumsum(np.isin(codes, [ord("="), ord(":")]))])
    quote, opening = np.isin(codes, [ord("'"), ord('"')]), np.isin(codes, list(map(ord, "=:\"'")))
    named = [named_secret(text, a, b) for a, b in zip(start.tolist(), end.tolist(), strict=True)]
    return np.stack([n, digits / n, upper / n, lower / n, (n - digits - upper - lower) / n,
                     inside(switch, np.minimum(start + 1, end)) / n, inside(rarity) / n,
                     inside(codes == ord(".")), inside(codes == ord("-")), inside(codes == ord("@")) > 0, luhn,
                     (start > 0) & opening[start - 1], assigned[start] > assigned[np.maximum(start - 4, 0)],
                     np.append(quote, False)[end], generator, named], axis=1).astype(float)


def _greatest(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Greatest of ``values`` in each range [first, last); 0 for an empty one."""
    found, levels = np.zeros(len(first), np.int64), [values]
    while 2 ** len(levels) <= len(values):
        half = 2 ** (len(levels) - 1)
        levels.append(np.maximum(levels[-1][:-half], levels[-1][half:]))
    some = np.flatnonzero(last > first)
    level = np.frexp((last - first)[some])[1] - 1
    for k in np.unique(level):
        at = some[level == k]
        found[at] = np.maximum(levels[k][first[at]], levels[k][last[at] - 2 ** k])
    return found


def seem_private(text: str, spans: np.ndarray, rules: list[Span]) -> np.ndarray:
    """Training labels: a candidate covers a rule's match or is a secret by its name or form."""
    start, end, _ = spans.T
    private = np.array([named_secret(text, a, b) or bool(_KEY_FORM.fullmatch(text, a, b))
                        for a, b in zip(start.tolist(), end.tolist(), strict=True)])
    for kind in KINDS:
        # Matches of one kind do not overlap, so both their starts and ends ascend.
        own = np.array([(a, b) for a, b, k in rules if k == kind], np.int64).reshape(-1, 2)
        touched = _greatest(own[:, 1] - own[:, 0], np.searchsorted(own[:, 1], start, "right"), np.searchsorted(own[:, 0], end))
        private |= touched >= np.maximum(0.8 * (end - start), 1)
    return private


@dataclass
class PersonalDataModel:
    """Boosted trees and each generator's cut-off."""

    trees: BoostedTrees
    cutoffs: np.ndarray

    def spans(self, text: str) -> list[tuple[int, int, str, bool]]:
        """All spans by start: those of the rules, and the best learned ones that overlap no other."""
        rules = rule_spans(text)
        taken = [(a, b) for a, b, _ in rules]
        found = [(*s, True) for s in rules]
        proposed = np.array(list(candidates(text)), np.int64).reshape(-1, 3)
        if len(proposed):
            rows = features(text, proposed)
            scores = self.trees.scores(rows)
            good = scores >= self.cutoffs[proposed[:, 2]]
            # Of what the trees accept, named values go first, and of equals the longer.
            order = np.lexsort((-proposed[:, 1], proposed[:, 0], -scores, -rows[:, -1]))
            chosen = without_overlaps(proposed[order[good[order]], :2].tolist(), taken)
            found += [(a, b, LEARNED, False) for a, b in chosen]
        return sorted(found, key=lambda s: (s[0], (*KINDS, LEARNED).index(s[2])))


def without_overlaps(wanted: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The wanted spans, best first, that overlap neither taken nor better ones."""
    if not wanted:
        return []
    bounds = np.unique([x for span in (*wanted, *taken) for x in span])
    used = np.zeros(len(bounds), bool)
    for a, b in taken:
        used[np.searchsorted(bounds, a):np.searchsorted(bounds, b)] = True
    chosen = []
    for a, b in wanted:
        cells = slice(np.searchsorted(bounds, a), np.searchsorted(bounds, b))
        if not used[cells].any():
            used[cells] = True
            chosen.append((a, b))
    return chosen


def fit(texts: list[str | None]) -> PersonalDataModel:
    """Train on the candidates of some texts; every fourth text only sets the cut-offs."""
    rows, labels, aside = [np.zeros((0, N_FEATURES))], [np.zeros(0, bool)], [np.zeros(0, bool)]
    for i, text in enumerate(texts):
        spans = np.array(list(candidates(text or "")), np.int64).reshape(-1, 3)
        if len(spans):
            rows.append(features(text, spans))
            labels.append(seem_private(text, spans, rule_spans(text)))
            aside.append(np.full(len(spans), i % 4 == 3))
    x, y, aside = np.concatenate(rows), np.concatenate(labels).astype(float), np.concatenate(aside)
    if len(x) > MAX_TRAIN_CANDIDATES:
        some = np.random.default_rng(3).choice(len(x), MAX_TRAIN_CANDIDATES, replace=False)
        x, y, aside = x[some], y[some], aside[some]
    kind = x[:, GENERATOR]
    cutoffs = np.full(3, 2.0)  # nothing is selected unless documents set aside support it
    if not len(x):
        return PersonalDataModel(BoostedTrees(), cutoffs)
    trees = fit_trees(x[~aside], y[~aside])
    scores = trees.scores(x)
    for generator in range(3):
        own = aside & (kind == generator)
        order = np.argsort(-scores[own], kind="stable")
        precision = np.cumsum(y[own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(precision >= MIN_PRECISION)
        if len(good):
            cutoffs[generator] = max(0.5, scores[own][order][good[-1]])
    return PersonalDataModel(trees, cutoffs)


def train(docs: DataFrame, max_docs: int = MAX_TRAIN_DOCS) -> PersonalDataModel:
    """Fit on at most ``max_docs`` documents, taken in order of a hash of their id."""
    ids = docs.select("doc_id", F.lit(0).alias("__label")).where("doc_id is not null").distinct()
    return fit(sample_texts(docs, ids, max_docs)["text"].to_pylist())


def personal_data(model: PersonalDataModel, text: Column) -> Column:
    """Spans of a text as structs, by start; offsets count code points and the end is exclusive."""

    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("rule", pa.bool_())])
        return pa.array([[{"kind": k, "start": a, "end": b, "rule": rule} for a, b, k, rule in model.spans(t.as_py() or "")]
                         for t in texts], pa.list_(kind))

    return F.arrow_udf(find, SPAN_TYPE)(text)


def redacted(model: PersonalDataModel, text: Column) -> Column:
    """The text with each span replaced by its kind in square brackets; a null stays null."""

    def clean(value: str | None) -> str | None:
        parts, past = [], 0
        for start, end, kind, _ in model.spans(value or ""):
            if start >= past:
                parts += [value[past:start], f"[{kind.upper()}]"]
            past = max(past, end)
        return "".join([*parts, value[past:]]) if parts else value

    def replace(texts: pa.Array) -> pa.Array:
        return pa.array([clean(t.as_py()) for t in texts], pa.string())

    return F.arrow_udf(replace, "string")(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """All documents with personal data replaced in ``text``; other columns unchanged."""
    limit_batches(docs.sparkSession)
    return docs.withColumn("text", redacted(train(docs), F.col("text")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per rule, a digest of the rules' spans, and all spans of every row of ``documents``.

    A null or empty text has no spans; repeated rows each give a row.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = docs.select("doc_id", personal_data(train(docs), F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    rules = F.filter("found", lambda s: s["rule"])
    return found.select(
        "doc_id", *[count(kind) for kind in KINDS],
        F.sha2(listed(rules), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
