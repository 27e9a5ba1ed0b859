"""Byte-pair token ids of whole texts, with a cache of encoded chunks.

Byte-level vocabularies encode each piece of a text on its own, and a space between
two words always starts a piece. So a text is cut before such spaces, and every
distinct chunk that keeps turning up goes through the tokenizer once per worker.
Texts are cut together, half a megabyte at a time, and each slice looks up a chunk once.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: A worker keeps up to twice so many chunks: when there are so many new ones, those not used since the last time go.
MAX_CHUNKS = 600_000
#: Longer chunks are not kept.
MAX_CHUNK_CHARS = 48

_INNER_SPACE = re.compile(r"\s \s|\0")
_SPACE_RUN = re.compile(r"\s\s")
#: The same run, or a zero byte, for Arrow, whose ``\s`` covers ASCII only.
_ODD_SPACE = (r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]{2}"
              r"|\x00")
#: What each byte is to a cut; a mark right after an ASCII letter starts a piece.
_CUT_BEFORE, _LETTER, _MARK = 1, 2, 3
_KINDS = np.array([_CUT_BEFORE if chr(b) in " \n" else _LETTER if b < 128 and chr(b).isalpha()
                   else _MARK if chr(b) in string.punctuation else 0 for b in range(256)], np.uint8)
#: Bytes of text that are cut together.
SLICE_BYTES = 512 * 1024
#: Characters before this one have long been letters or not in every Unicode version.
_SETTLED = "ɐ"


def default_tokenizer() -> str:
    """Path of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[int, str]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class Encoder(dict):
    """Chunk to packed ids (little-endian unsigned 32-bit); call :meth:`encode` for texts."""

    def __init__(self, path: str, max_chunks: int = MAX_CHUNKS):
        super().__init__({"": b""})
        self.older: dict[str, bytes] = {}
        self.max_chunks = max_chunks
        self.tokenizer = Tokenizer.from_file(path)
        # Texts that hold the vocabulary's special strings need the whole tokenizer.
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        before, self.tokenize = self.tokenizer.pre_tokenizer, self.tokenizer.model.tokenize
        self.by_chunk = (self.tokenizer.normalizer is None and type(before).__name__ == "ByteLevel"
                         and not before.add_prefix_space and before.use_regex)
        self.letters = _byte_letters()
        self.odd = "|".join([_ODD_SPACE, *map(re.escape, self.specials)])

    def _ids(self, chunk: str) -> bytes:
        word = chunk[1:] if chunk[0] == " " else chunk
        settled = word.isascii() or max(word) < _SETTLED
        if settled and word.isalpha():
            pieces = [chunk.replace(" ", self.letters[ord(" ")]) if chunk.isascii()
                      else chunk.encode().decode("latin-1").translate(self.letters)]
        elif settled and word[:-1].isalpha() and word[-1] in ",.;:!?|":
            return self[chunk[:-1]] + self[word[-1]]
        else:
            pieces = [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(chunk)]
        return array("I", [t.id for piece in pieces for t in self.tokenize(piece)]).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            ids = self._ids(chunk)
        if len(chunk) <= MAX_CHUNK_CHARS:
            if len(self) >= self.max_chunks:
                self.older = self.copy()
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a text; no ids for an empty or null one."""
        if not text:
            return b""
        if self.by_chunk and not _INNER_SPACE.search(text) and not any(s in text for s in self.specials):
            chunks = text.replace(" ", "\0 ")
            if not _SPACE_RUN.search(text):
                # A line break between two other characters is a piece of its own.
                chunks = chunks.replace("\n", "\0\n\0")
            return b"".join(map(self.__getitem__, chunks.split("\0")))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """What :meth:`encode` gives for each text of an Arrow array."""
        if not self.by_chunk:
            yield from (self.encode(text.as_py()) for text in texts)
            return
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(texts):
            done = sizes[first - 1] if first else 0
            end = max(first + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
            yield from self._encode_slice(texts.slice(first, end - first))
            first = end

    def _encode_slice(self, texts: pa.Array) -> Iterator[bytes]:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = pc.match_substring_regex(texts, self.odd)
        plain = pc.if_else(odd, "", texts)
        # Chunks start at texts, spaces and line breaks, after line breaks, and where a word ends in a mark.
        bounds = np.frombuffer(plain.buffers()[1], np.int64)[plain.offset:plain.offset + len(plain) + 1]
        data = plain.buffers()[2] or pa.py_buffer(b"")
        letters = np.frombuffer(data, np.uint8)[:bounds[-1]]
        kinds = _KINDS[letters]
        starts = np.append(kinds == _CUT_BEFORE, False)
        breaks = letters == ord("\n")
        starts[1:] |= breaks
        starts[1:-1] |= (kinds[1:] == _MARK) & (kinds[:-1] == _LETTER)
        starts[bounds] = True
        starts[-1] = True
        starts = np.flatnonzero(starts)
        chunks = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data).dictionary_encode()
        known = list(map(self.__getitem__, chunks.dictionary.to_numpy(zero_copy_only=False)))
        # The ids of all distinct chunks in a row, and where each place in the texts takes its own from.
        ids = np.frombuffer(b"".join(known), "<u4")
        counts = np.fromiter(map(len, known), np.int64, len(known)) // 4
        which = chunks.indices.to_numpy()
        lengths = counts[which]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        shift = (np.cumsum(counts) - counts)[which] - ends[:-1]
        ids = ids[np.arange(ends[-1]) + np.repeat(shift, lengths)]
        ends = ends[np.searchsorted(starts, bounds)]
        for i, is_odd in enumerate(odd.to_pylist()):
            yield self.encode(texts[i].as_py()) if is_odd else ids[ends[i]:ends[i + 1]].tobytes()


@lru_cache(maxsize=1)
def encoder(path: str, max_chunks: int = MAX_CHUNKS) -> Encoder:
    """The worker's encoder for a vocabulary file."""
    return Encoder(path, max_chunks)
