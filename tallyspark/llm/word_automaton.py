"""BPE encoding of words by an automaton made from the merges, and decoding by its arc labels.

The automaton over tokens has a state for each token, the one read last, and an arc for each that may follow.
At first every character may follow every other. Each merge of u and v into w, in order, adds a gadget: the arc
from u to v goes, and w is entered as u was and left as v was. What remains in the end spells every word in one
way only, as merging would. A gadget refers to the arcs it takes over, since copies would be too many.

Words come in characters, so the automaton is made deterministic over these. A state is what can matter of the
characters read: the beginnings of tokens that may still grow, each with the token before it. Its arcs are
worked out when a word first takes them, and looked up in a table from then on. An arc's label is the last
token of the word so far; from the end of a word, labels lead back from token to token.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tallyspark.llm.spans import GROUP_CHARS, SPACE, vocabulary_file
from tallyspark.llm.texts import read_texts, small_batches

TOKENIZER = "word_bpe_49k.json"
#: Arcs and words held by one worker. Beyond this they are forgotten, and worked out again when needed.
KEPT_ARCS = 500_000
KEPT_WORDS = 200_000
#: Words taken one by one, when so few are left that are longer than all others.
FEW_WORDS = 16

#: What ``str.split`` takes for white space and the vocabulary's split pattern doesn't.
_CONTROLS = re.compile("[\x1c-\x1f]")

class TokenAutomaton:
    """Which token may follow which. Tokens are numbers, and each has the time of its gadget, 0 for a character."""

    def __init__(self) -> None:
        self.gadgets: dict[int, tuple[int, int, int]] = {}
        self.removed: dict[tuple[int, int], int] = {}

    def add_merge(self, left: int, right: int, merged: int) -> bool:
        """Whether the merge can take place: not if earlier ones never leave ``left`` before ``right``."""
        if not self.follows(left, right):
            return False
        time = len(self.removed) + 1
        self.removed[left, right] = time
        self.gadgets[merged] = time, left, right
        return True

    def follows(self, left: int, right: int) -> bool:
        """Whether there is an arc from ``left`` to ``right``, found in the gadgets that passed it on."""
        until = len(self.removed) + 1
        while self.removed.get((left, right), until) >= until:
            (made_left, _, end), (made_right, start, second) = (self.gadgets.get(t, (0, t, t)) for t in (left, right))
            if not made_left and not made_right:
                return True
            if made_left >= made_right:
                until, left = made_left, end
                right = start if made_left == made_right else right
            elif left == start == second:  # of three alike, the first two are merged
                return False
            else:
                until, right = made_right, start
        return False


class WordAutomaton:
    """Encodes words, given as sequences of symbols: characters, the last one with the end mark.

    Symbols have numbers. What the tables hold are whole numbers as well, put together from two: a state or the
    beginning of a token with a symbol, and either of these with a token.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], end_mark: str):
        self.tokens, self.end_mark = TokenAutomaton(), end_mark
        never = {left + right for left, right in merges
                 if not self.tokens.add_merge(vocabulary[left], vocabulary[right], vocabulary[left + right])}
        made = {left + right for left, right in merges}
        self.codes = {symbol: i for i, symbol in enumerate(token for token in vocabulary if token not in made)}
        self.symbols, self.start = len(self.codes), max(vocabulary.values()) + 1
        self.lengths = np.zeros(self.start, np.int64)
        # The numbers of symbols by character, as they are and with the end mark.
        self.plain, self.final = np.full((2, max(map(ord, (c[0] for c in self.codes))) + 1), -1, np.int64)
        for symbol, code in self.codes.items():
            (self.final if symbol.endswith(end_mark) and symbol != end_mark else self.plain)[ord(symbol[0])] = code
        self.spelled: dict[int, int] = {}  # the beginnings of tokens, as a tree of symbols
        self.complete: dict[int, int] = {}
        self.growing: set[int] = set()
        for token, number in vocabulary.items():
            if token in never:
                continue
            at, codes = 0, self.spell(token.removesuffix(end_mark)) if token.endswith(end_mark) else [self.codes[c] for c in token]
            for code in codes:
                self.growing.add(at)
                at = self.spelled.setdefault(at * self.symbols + code, len(self.spelled) + 1)
            self.complete[at], self.lengths[number] = number, len(codes)
        self.forget()

    def spell(self, word: str) -> list[int]:
        return [*map(self.codes.__getitem__, word[:-1]), self.codes[word[-1] + self.end_mark]]

    def forget(self) -> None:
        first = (self.start,)
        self.states, self.numbers = [first], {first: 0}
        self.arcs: dict[int, int] = {}

    def add_arc(self, state: int, code: int) -> int:
        """The state that a symbol leads to, with the label."""
        last, grown, tokens = None, [], self.start + 1
        for begun, before in (divmod(x, tokens) for x in self.states[state]):
            at = self.spelled.get(begun * self.symbols + code)
            if at is None:
                continue
            if at in self.growing:
                grown.append(at * tokens + before)
            token = self.complete.get(at)
            if last is None and token is not None and (before == self.start or self.tokens.follows(before, token)):
                last = token
        key = (*grown, last)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
        self.arcs[state * self.symbols + code] = arc = self.numbers[key] * tokens + last
        return arc

    def arc(self, key: int) -> int:
        """The table's entry for a state and symbol, worked out if it has none."""
        found = self.arcs.get(key)
        return self.add_arc(*divmod(key, self.symbols)) if found is None else found

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words, none of them empty, and where those of each word end. Words take a step at a time together."""
        if len(self.arcs) > KEPT_ARCS:
            self.forget()
        if not words:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        codes = self.plain[chars]
        codes[ends - 1] = self.final[chars[ends - 1]]
        if codes.min() < 0:
            raise ValueError("the vocabulary lacks a character")
        order = np.argsort(-sizes, kind="stable")
        left, starts = np.searchsorted(-sizes[order], -np.arange(sizes.max()), "left"), (ends - sizes)[order]
        states, labels, tokens = np.zeros(len(words), np.int64), np.empty(len(chars), np.int32), self.start + 1
        for step, count in enumerate(left.tolist()):
            if count < FEW_WORDS:
                break
            at = starts[:count] + step
            keys, same = np.unique(states[:count] * self.symbols + codes[at], return_inverse=True)
            arcs = np.fromiter(map(self.arc, keys.tolist()), np.int64, len(keys))[same]
            states[:count], labels[at] = arcs // tokens, arcs % tokens
        else:
            step, count = len(left), 0
        for number in range(count):  # a few long words are left, which go on by themselves
            start, state = int(starts[number]), int(states[number])
            for at in range(start + step, start + int(sizes[order[number]])):
                state, labels[at] = divmod(self.arc(state * self.symbols + int(codes[at])), tokens)
        last = np.zeros(len(chars), bool)
        at, first = ends - 1, ends - sizes
        while len(at):
            last[at] = True
            at = at - self.lengths[labels[at]]
            inside = at >= first
            at, first = at[inside], first[inside]
        return labels[last], np.cumsum(last)[ends - 1]

    def __call__(self, word: str) -> list[int]:
        """The tokens of a word that isn't empty."""
        return self.encode([word])[0].tolist()


class TextEncoder:
    """Encodes texts by the tokenizer file at ``path``, whose rules also clean texts and split them into words."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own
        tokenizer = Tokenizer.from_file(path)
        self.clean, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = {token.content: np.int32(number).tobytes() for number, token in tokenizer.get_added_tokens_decoder().items()}
        self.specials = re.compile("({})".format("|".join(map(re.escape, self.special)) or r"(?!)"))
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.automaton = WordAutomaton(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def learn(self, parts: set[str]) -> None:
        """Keep the ids of each part of a text that has no white space in it."""
        if len(self.known) > KEPT_WORDS:
            self.known, self.older = {}, self.known
        new = parts - self.known.keys()
        again = new & self.older.keys()
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        new = list(new - again)
        text = self.clean(" ".join(new))
        words = self.split(text)
        ids, ends = self.automaton.encode([word for word, _ in words])
        # How many words start before the end of each part, and how many ids these have.
        parts = np.cumsum(np.fromiter((len(part) + 1 for part in text.split(" ")), np.int64))
        before = np.searchsorted(np.fromiter((start for _, (start, _) in words), np.int64, len(words)), parts)
        cuts = (4 * np.append(0, ends)[before]).tolist()
        data = ids.astype("<i4").tobytes()
        self.known.update(zip(new, [data[start:end] for start, end in zip([0, *cuts], cuts)]))

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self.encode_group(group)
                group, size = [], 0
        yield from self.encode_group(group)

    def encode_group(self, texts: list[str]) -> Iterator[bytes]:
        texts = [self.specials.split(text) if "<|" in text else [text] for text in texts]
        parts = [[self.parts(piece) for piece in text] for text in texts]
        self.learn(set().union(*(pieces for text in parts for pieces in text[::2])))
        for text, pieces in zip(texts, parts):
            yield b"".join(self.special[piece] if i % 2 else b"".join(map(self.known.__getitem__, found))
                           for i, (piece, found) in enumerate(zip(text, pieces)))

    @staticmethod
    def parts(text: str) -> list[str]:
        return list(filter(None, re.split(f"[{SPACE}]+", text))) if _CONTROLS.search(text) else text.split()


@cache
def load_encoder(path: str) -> TextEncoder:
    """Tasks that follow each other in one process share an encoder, with its automaton and words."""
    return TextEncoder(path)


@cache
def arc_labels(path: str) -> list[str]:
    """What each id stands for, special tokens included."""
    labels = Tokenizer.from_file(path).get_vocab(with_added_tokens=True)
    return sorted(labels, key=labels.get)


def encode_words(text: Column | str, path: str) -> Column:
    """The ids of each text as little-endian 32-bit integers; null for a null text.

    Special tokens that stand in a text get their ids. A text without words has no ids.
    """
    @F.arrow_udf(T.BinaryType())
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder(path)
        for texts in batches:
            found = encoder([text or "" for text in texts.to_pylist()])
            yield pa.array((None if missing else ids for missing, ids in zip(texts.is_null().to_pylist(), found)), pa.binary())

    return encode(text)


def decode_words(ids: Column | str, path: str) -> Column:
    """The labels of the arcs that ``ids`` take, joined by spaces; the vocabulary has no rule to undo its splitting."""
    @F.arrow_udf(T.StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = arc_labels(path)
        for lists in batches:
            yield pa.array((None if data is None else " ".join(map(labels.__getitem__, np.frombuffer(data, "<i4").tolist()))
                            for data in lists.to_pylist()), pa.string())

    return decode(ids)


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids, decoded): the ids of each text, and what they decode to, in one pass. A null text counts as empty."""
    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, labels = load_encoder(path), arc_labels(path)
        for batch in small_batches(batches):
            ids = list(encoder(batch.column(1).to_pylist()))
            texts = [" ".join(map(labels.__getitem__, np.frombuffer(data, "<i4").tolist())) for data in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(both, "doc_id long, ids binary, decoded string")


def word_ids_job(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids, and of the text that they decode to."""
    found = round_trip(read_texts(spark, source_dir, "documents"), path or vocabulary_file(TOKENIZER))
    return found.select("doc_id", F.expr("length(ids) div 4").cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
