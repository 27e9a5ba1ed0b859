"""A byte-pair tokenizer compiled to a deterministic transducer that counts tokens.

The last token of every prefix of a word decides how the word goes on: a token may end
a longer prefix when the tokenizer would split it and the token before it just there. A
state therefore keeps the last tokens of those prefixes that some token can still start
after, and how many tokens they have. Reading a byte moves to another state and emits
the change in the number of tokens. States are compiled when a text first reaches them.

Texts are read as many chunks side by side. A chunk first starts from a guessed state; the
true one, known once the chunk before it has ended, is followed until it meets the guessed
run, from where on both agree. Composing the chunks in this way gives the exact counts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerlens.llm.words import doc_slices, text_buffers

#: Word pattern of the vocabularies that can be compiled, and its endings after an apostrophe.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

#: Bytes that each chunk reads, and transitions kept before a worker compiles anew.
CHUNK_BYTES = 128
MAX_TRANSITIONS = 1 << 21

#: Symbols: a byte inside a word, a word's last byte (from 256 on), and a byte between words.
LAST, BETWEEN, SYMBOLS = 256, 512, 513
SPACE, LETTER, DIGIT, OTHER, ODD, UNKNOWN = range(6)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _byte_of_letter() -> dict[str, int]:
    """The byte that each printable stand-in of byte-level vocabularies means."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class Transducer:
    """States and transitions of one vocabulary, compiled on demand."""

    def __init__(self, model: dict):
        letters, suffix = _byte_of_letter(), model["end_of_word_suffix"]
        vocab = model["vocab"]
        self.symbols: dict[int, tuple[int, ...]] = {}
        self.children: dict[tuple[int, int], int] = {}
        self.token_at: dict[int, int] = {}
        self.inner: set[int] = set()
        for token, number in vocab.items():
            ends = token.endswith(suffix)
            symbols = [letters[c] for c in (token.removesuffix(suffix) if ends else token)]
            symbols[-1] += LAST * ends
            self.symbols[number] = tuple(symbols)
            node = 0
            for symbol in symbols:
                self.inner.add(node)
                node = self.children.setdefault((node, symbol), len(self.children) + 1)
            self.token_at[node] = number
        self.base = {s[0]: number for number, s in self.symbols.items() if len(s) == 1}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.valid: dict[tuple[int, int], bool] = {}
        self.clear()

    def clear(self) -> None:
        """Forget all states but the first, in which words start."""
        first = ((0, -1, 0),)
        self.states, self.numbers = [first], {first: 0}
        self.count = 0
        self._allocate(16)

    def _allocate(self, bits: int) -> None:
        self.bits = bits
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.zeros(1 << bits, np.int64)

    def splits(self, left: int, right: int) -> bool:
        """Whether the tokenizer leaves the texts of two tokens as these two."""
        found = self.valid.get((left, right))
        if found is None:
            parts = [self.base[s] for s in self.symbols[left]]
            cut = len(parts)
            parts += [self.base[s] for s in self.symbols[right]]
            found = True
            while True:
                ranked = [(*self.merges[pair], i) for i, pair in enumerate(zip(parts, parts[1:], strict=False)) if pair in self.merges]
                if not ranked:
                    break
                _, merged, i = min(ranked, key=lambda m: (m[0], m[2]))
                if i + 1 == cut:
                    found = False
                    break
                cut -= i + 1 < cut
                parts[i:i + 2] = [merged]
            self.valid[left, right] = found
        return found

    def step(self, state: int, symbol: int) -> tuple[int, int]:
        """The next state, and how many more tokens the prefix read so far has."""
        if symbol == BETWEEN:
            return 0, 0
        entries, change, last = [], None, None
        for node, before, tokens in self.states[state]:
            node = self.children.get((node, symbol))
            if node is None:
                continue
            token = self.token_at.get(node)
            if change is None and token is not None and (before < 0 or self.splits(before, token)):
                change, last = tokens + 1, token
            if node in self.inner:
                entries.append((node, before, tokens))
        if symbol >= LAST:
            return 0, change
        # Token counts are kept relative to those of the newest prefix.
        following = (*((node, before, tokens - change) for node, before, tokens in entries), (0, last, 0))
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
        return number, change

    def _insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        while len(keys):
            slots = self._slots(keys)
            while True:
                taken = self.keys[slots] >= 0
                if not taken.any():
                    break
                slots[taken] = (slots[taken] + 1) & (len(self.keys) - 1)
            # Of several keys for one slot the first stays, the others search on.
            _, first = np.unique(slots, return_index=True)
            self.keys[slots[first]], self.values[slots[first]] = keys[first], values[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values = keys[rest], values[rest]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _MIX) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _compile(self, keys: np.ndarray) -> None:
        keys = np.unique(keys)
        values = []
        for key in keys.tolist():
            state, change = self.step(*divmod(key, SYMBOLS))
            values.append((state << 8) + change + 128)
        self.count += len(keys)
        if self.count * 4 > len(self.keys):
            old = self.keys >= 0
            old_keys, old_values = self.keys[old], self.values[old]
            self._allocate((self.count * 8).bit_length())
            self._insert(old_keys, old_values)
        self._insert(keys, np.array(values, np.int64))

    def move(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and changes of many runs that each read one symbol."""
        keys = states * SYMBOLS + symbols
        while True:
            slots = self._slots(keys)
            found = self.keys[slots]
            other = np.flatnonzero(found != keys)
            missing = []
            while len(other):
                absent = found[other] < 0
                missing.append(other[absent])
                other = other[~absent]
                slots[other] = (slots[other] + 1) & (len(self.keys) - 1)
                found[other] = self.keys[slots[other]]
                other = other[found[other] != keys[other]]
            missing = np.concatenate(missing) if missing else other
            if not len(missing):
                break
            self._compile(keys[missing])
        values = self.values[slots]
        return values >> 8, (values & 255) - 128

    def changes(self, symbols: np.ndarray) -> np.ndarray:
        """How many more tokens there are after each symbol of a stream that starts between words."""
        if self.count > MAX_TRANSITIONS:
            self.clear()
        chunks = -(-len(symbols) // CHUNK_BYTES)
        padded = np.full(chunks * CHUNK_BYTES, BETWEEN, np.int64)
        padded[:len(symbols)] = symbols
        rows = padded.reshape(chunks, CHUNK_BYTES).T.copy()
        states, changes = np.zeros((CHUNK_BYTES + 1, chunks), np.int64), np.empty((CHUNK_BYTES, chunks), np.int8)
        for i in range(CHUNK_BYTES):
            states[i + 1], changes[i] = self.move(states[i], rows[i])
        # A chunk's true first state is the last one of the chunk before.
        wrong = np.flatnonzero(states[-1, :-1] != states[0, 1:]) + 1
        while len(wrong):
            states[0, wrong] = states[-1, wrong - 1]
            runs, now = wrong, states[0, wrong]
            for i in range(CHUNK_BYTES):
                now, changes[i, runs] = self.move(now, rows[i, runs])
                differs = now != states[i + 1, runs]
                runs, now = runs[differs], now[differs]
                if not len(runs):
                    break
                states[i + 1, runs] = now
            # Only runs that never met the guessed one change the next chunk's start.
            wrong = runs[runs + 1 < chunks] + 1
        return changes.T.reshape(-1)[:len(symbols)]


class TokenCounter:
    """Token counts of whole texts for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        splits = spec["pre_tokenizer"].get("pretokenizers", [{}])
        if splits[0].get("pattern") != {"Regex": WORD_PATTERN} or not spec["model"].get("end_of_word_suffix"):
            raise ValueError(f"{path} is not a vocabulary of lower-case words with word ends")
        tokenizer = Tokenizer.from_file(path)
        self.normalize = tokenizer.normalizer.normalize_str
        self.pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        self.specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.transducer = Transducer(spec["model"])
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self.lower = np.arange(0x110000, dtype=np.uint32)

    def _classify(self, points: np.ndarray) -> None:
        """Learn from the tokenizer itself how it lower-cases and splits characters."""
        for point in np.unique(points).tolist():
            normal = self.normalize(chr(point))
            if len(normal) != 1:
                self.kinds[point] = ODD
                continue
            self.lower[point] = ord(normal)
            pieces = self.pieces(normal * 2 + "a")
            self.kinds[point] = (DIGIT if len(pieces) == 3 else OTHER if len(pieces) == 2
                                 else LETTER if pieces[0][1][0] == 0 else SPACE)

    def _points(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        unknown = self.kinds[points] == UNKNOWN
        if unknown.any():
            self._classify(points[unknown])
        return points

    def _prepared(self, text: str) -> str:
        """The text in composed form, without characters that turn into several."""
        if text.isascii() or is_normalized("NFC", text) and not (self.kinds[self._points(text)] == ODD).any():
            return text
        return self.normalize(text)

    def _symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The transducer's input for some texts, and where each text ends in it."""
        points = self._points("".join(texts))
        kinds, points = self.kinds[points], self.lower[points]
        ends = np.cumsum([len(t) for t in texts])
        first = np.ones(len(points) + 1, bool)  # of a word, or after the last character
        first[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
        first[ends] = True
        first[0] = True
        # An apostrophe that begins a run of marks takes certain endings with it.
        marks = np.flatnonzero((points == ord("'")) & first[:-1])
        padded = np.concatenate([points, np.zeros(3, np.uint32)])
        for ending in ENDINGS:
            found = marks
            for k, letter in enumerate(ending, 1):
                found = found[padded[found + k] == ord(letter)]
                # The letters must belong to the same text.
                found = found[~first[found + k]] if k > 1 else found[~np.isin(found + 1, ends)]
            first[found + 1] = False
            first[found + len(ending) + 1] = True
        data = np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8)
        sizes = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        upto = np.concatenate([[0], np.cumsum(sizes)])
        symbols = data.astype(np.int64)
        symbols[upto[1:][first[1:]] - 1] += LAST
        symbols[np.repeat(kinds == SPACE, sizes)] = BETWEEN
        return symbols, upto[ends]

    def _counts(self, texts: list[str]) -> np.ndarray:
        if not any(texts):
            return np.zeros(len(texts), np.int64)
        symbols, ends = self._symbols(texts)
        totals = np.concatenate([[0], np.cumsum(self.transducer.changes(symbols), dtype=np.int64)])
        return np.diff(totals[ends], prepend=0)

    def counts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token counts of a text column, in slices; null texts are empty.

        Special strings inside a text are one token each, as the tokenizer has it by default.
        """
        offsets, data = text_buffers(texts)
        for start, end in doc_slices(offsets):
            parts, owners = [], []
            extra = np.zeros(end - start, np.int64)
            for i in range(start, end):
                rest = [data[offsets[i]:offsets[i + 1]].tobytes().decode()]
                if "<|" in rest[0]:
                    for special in self.specials:
                        rest = [x for part in rest for x in part.split(special)]
                    extra[i - start] = len(rest) - 1
                parts += map(self._prepared, rest)
                owners += [i - start] * len(rest)
            np.add.at(extra, owners, self._counts(parts))
            yield extra


@lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    """The worker's counter for a vocabulary file."""
    return TokenCounter(path)
