"""Word-level encoding against the tokenizer library."""

import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyspark.llm.spans import vocabulary_file
from tallyspark.llm.word_automaton import TOKENIZER, TextEncoder, WordAutomaton, decode_words, encode_words, round_trip

TEXTS = ["Hello world, it's  me\n\n AGAIN ", "", None, "   ", "a\x1cb\x1f c\x85d 　e", "x" * 700, "don't 1234 I'LL", "tab\t \tend",
         "日本語 text 123", "a<|endoftext|>b <|startoftext|> <|other|>", "é ́e ΑΣ İ", "🙂🙂!?", "Ⅷ ² ½ ؀"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_file(TOKENIZER))


def test_words_are_merged_as_by_rank():
    """All words of up to seven letters, with merges of one letter with itself, and of what others made."""
    merges = [("a", "a"), ("b", "a"), ("aa", "b"), ("ba", "a"), ("a", "b."), ("aa", "aa"), ("aab", "ba"), ("b", "b"), ("a", "a.")]
    symbols = ["a", "b", "a.", "b.", *(left + right for left, right in merges)]
    vocabulary = {symbol: i for i, symbol in enumerate(symbols)}
    automaton = WordAutomaton(vocabulary, merges, ".")

    def merged(parts):
        while True:
            ranks = [merges.index(pair) if pair in merges else len(merges) for pair in zip(parts, parts[1:])]
            if not ranks or min(ranks) == len(merges):
                return parts
            at = ranks.index(min(ranks))
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2:]]

    for length in range(1, 8):
        for code in range(1 << length):
            word = "".join("ab"[code >> i & 1] for i in range(length))
            assert [symbols[i] for i in automaton(word)] == merged([*word[:-1], word[-1] + "."]), word


def test_texts_have_the_ids_and_the_decoding_of_the_library(spark, library):
    pick = random.Random(5)
    texts = [*TEXTS, "".join(pick.choice(["word", "It's", " ", "\n", "é!", "42", "zz", "\t"]) for _ in range(5000)), TEXTS[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = vocabulary_file(TOKENIZER)
    rows = docs.select("doc_id", encode_words("text", path).alias("ids")).select("doc_id", "ids", decode_words("ids", path).alias("text"))
    for row in rows.collect():
        text = texts[row.doc_id]
        if text is None:
            assert row.ids is None and row.text is None
            continue
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, text
        assert row.text == library.decode(ids, skip_special_tokens=False)
    together = {row.doc_id: (row.ids or b"", row.text or "") for row in rows.collect()}
    assert {row.doc_id: (row.ids, row.decoded) for row in round_trip(docs, path).collect()} == together


def test_forgotten_words_and_arcs_are_worked_out_again(library, monkeypatch):
    monkeypatch.setattr("tallyspark.llm.word_automaton.KEPT_WORDS", 20)
    monkeypatch.setattr("tallyspark.llm.word_automaton.KEPT_ARCS", 50)
    encode, pick = TextEncoder(vocabulary_file(TOKENIZER)), random.Random(1)
    letters = json.dumps("abcdefgh")[1:-1]
    for _ in range(30):
        text = " ".join("".join(pick.choices(letters, k=pick.randint(1, 4))) for _ in range(40))
        assert np.frombuffer(next(encode([text])), np.int32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_an_empty_table_gives_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    ids = encode_words("text", vocabulary_file(TOKENIZER))
    assert docs.select(decode_words(ids, vocabulary_file(TOKENIZER))).collect() == []
