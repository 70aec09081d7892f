"""Encoding text word by word, with the ids of each distinct word kept for the next time it occurs.

A byte-level BPE vocabulary splits text into pre-tokens before it merges bytes, and a pre-token that
holds a word takes at most the one space before it. So a text cut before its single spaces and line ends
has the ids of its parts, one after another, and most parts of a corpus have been seen before.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space as the vocabularies' split pattern sees it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACES = pa.array([c for c in map(chr, range(0x3001)) if re.match(f"[{SPACE}]", c)], pa.large_string())
#: Bytes that may begin or end a character of white space.
_FIRST, _LAST = (np.isin(np.arange(256), [c.encode()[at] for c in _SPACES.to_pylist()]) for at in (0, -1))

#: Anything beyond the Latin blocks, whose characters no version of Unicode classes otherwise.
NOT_LATIN = re.compile("[^\0-\u024f]")

#: Words kept by one worker: when they are more, only those that occurred again since the last time stay.
KEPT_WORDS = 400_000
#: Texts are split into words so many characters at a time, which bounds the memory for them.
GROUP_CHARS = 2_000_000
#: Known words are looked up for so many characters at a time.
LOOKUP_CHARS = 4_000_000


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(data: bytes, cuts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The parts of ``data`` between neighbouring ``cuts``, without copying them."""
    offsets = np.ascontiguousarray(cuts, np.int64)
    return pa.Array.from_buffers(kind, len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def ids_of_parts(parts: pa.LargeStringArray, ids: Sequence[int], token_bytes: np.ndarray) -> pa.LargeBinaryArray:
    """Each part's share of the ``ids`` of all parts together, told apart by the bytes that tokens stand for."""
    ids = np.asarray(ids, np.int32)
    ends = np.cumsum(pc.binary_length(parts).to_numpy())
    cuts = 4 * (np.searchsorted(np.cumsum(token_bytes[ids]), ends) + 1)
    return slices(ids.tobytes(), np.append(0, cuts), pa.large_binary())


def ids_in(parts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``parts`` one after another, and where each part's begin, the end of the last included."""
    _, offsets, data = parts.buffers()
    ends = np.frombuffer(offsets, np.int64, len(parts) + 1) // 4
    return np.frombuffer(data or b"", np.int32, ends[-1]), ends


def joined(texts: pa.LargeStringArray, between: str = "") -> str:
    return between.join(texts.to_numpy(zero_copy_only=False))


class KnownIds:
    """The ids of distinct strings. ``encode`` gives those of new ones, all together, and they are kept."""

    def __init__(self, encode: Callable[[pa.LargeStringArray], pa.LargeBinaryArray]):
        self.encode = encode
        self.places: dict[str, int] = {}
        self.ids = pa.array([], pa.large_binary())
        self.again = np.zeros(0, bool)

    def __call__(self, strings: pa.LargeStringArray) -> pa.LargeBinaryArray:
        keys = strings.to_numpy(zero_copy_only=False)
        at = np.fromiter(map(self.places.get, keys, repeat(-1)), np.int64, len(keys))
        unknown = at < 0
        self.again[at[~unknown]] = True
        new = keys[unknown]
        if len(new):
            at[unknown] = np.arange(len(self.places), len(self.places) + len(new))
            self.ids = pa.concat_arrays([self.ids, self.encode(strings.filter(pa.array(unknown)))])
            self.places.update(zip(new, at[unknown].tolist()))
            self.again = np.append(self.again, np.zeros(len(new), bool))
        found = self.ids.take(pa.array(at))
        if len(self.places) > KEPT_WORDS:
            self.places = {key: place for place, key in enumerate(compress(self.places, self.again.tolist()))}
            self.ids = self.ids.filter(pa.array(self.again))
            self.again = np.zeros(len(self.places), bool)
        return found


class WordEncoder:
    """Encodes texts with ``encode``, which gives the ids of any text.

    ``token_bytes`` has the length in bytes of each id's token. ``encode_latin`` may be a faster way for texts
    of Latin letters and signs.
    """

    def __init__(self, encode: Callable[[str], Sequence[int]], token_bytes: np.ndarray,
                 encode_latin: Callable[[str], Sequence[int]] | None = None):
        self.encode, self.token_bytes, self.encode_latin = encode, token_bytes, encode_latin or encode
        self.known = KnownIds(self.encode_words)

    def direct(self, text: str) -> np.ndarray:
        return np.array(self.encode(text), np.int32)

    def encode_words(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """The ids of words that start with a space or line end.

        Those that end with white space are encoded one by one, as it would run into the next word's. Latin ones
        go by themselves.
        """
        open_end = pc.is_in(pc.utf8_slice_codeunits(words, -1), value_set=_SPACES).to_numpy(zero_copy_only=False)
        other = np.zeros(len(words), bool)
        if NOT_LATIN.search(joined(words)):
            other = np.array([bool(NOT_LATIN.search(word)) for word in words.to_numpy(zero_copy_only=False)])
        kinds = np.where(open_end, 0, np.where(other, 1, 2))
        alone, others, latin = (words.filter(pa.array(kinds == kind)) for kind in range(3))
        ids = [pa.array([self.direct(word).tobytes() for word in alone.to_pylist()], pa.large_binary())]
        for some, encode in ((others, self.encode), (latin, self.encode_latin)):
            if len(some):
                ids.append(ids_of_parts(some, encode(joined(some)), self.token_bytes))
        return pa.concat_arrays(ids).take(pa.array(np.argsort(np.argsort(kinds, kind="stable"))))

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as 32-bit integers."""
        found, group, size = [], [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= LOOKUP_CHARS:
                found += self.encode_group(group)
                group, size = [], 0
        return found + (self.encode_group(group) if group else [])

    def encode_group(self, texts: list[str]) -> list[np.ndarray]:
        whole = [text[:1].isspace() for text in texts]
        # A line end is put before each text and its id left out, so that first words are found as others are.
        lines = [b"\n" if uncut else b"\n" + text.encode() for text, uncut in zip(texts, whole)]
        starts = np.cumsum([0, *map(len, lines)])
        data = b"".join([*lines, b"\n"])
        letters = np.frombuffer(data, np.uint8)
        cuts = np.flatnonzero((letters[:-1] == ord(" ")) | (letters[:-1] == ord("\n")))
        # No cut amid a longer run of white space, which may be one pre-token.
        inside = _LAST[letters[cuts - 1]] & _FIRST[letters[cuts + 1]]
        inside[np.searchsorted(cuts, starts[:-1])] = False
        cuts = cuts[~inside]
        words = slices(data, np.append(cuts, starts[-1]), pa.large_string()).dictionary_encode()
        ids, ends = ids_in(self.known(words.dictionary).take(words.indices))
        ends = ends[np.searchsorted(cuts, starts)].tolist()
        return [self.direct(text) if uncut else ids[start + 1:end]
                for text, uncut, start, end in zip(texts, whole, ends, ends[1:])]
