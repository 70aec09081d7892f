"""Encoding against the tokenizer libraries, and round trips of packed ids."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from tallyspark.llm import bpe, packed_ids, spans
from tallyspark.llm.spans import vocabulary_file
from tallyspark.llm.texts import small_batches

TEXTS = ["Hello world, it's  me\n\n again ", "", None, "   ", "a b 　 c", "x" * 700 + " y", " lead", "tab\t \tend  ",
         "日本語 text 123", "<|endoftext|>", "\nline\n\nline \n line\n\n\nline\r\nline.\n", "end\n\n"]


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(6)
    long = "".join(pick.choice(["word", "it's", " ", "  ", "\n", " \n ", "é!", "42", "z" * 90]) for _ in range(3000))
    texts = [*TEXTS, long, " ".join(long.split())]
    return spark.createDataFrame([*((i, t, 0) for i, t in enumerate(texts)), (1, "", 0), (None, "no id", 0)],
                                 "doc_id long, text string, ids int")


@pytest.mark.parametrize("chunk,overlap", [(100, 30), (1000, 64), (32768, 512)])
def test_ids_are_those_of_the_library(docs, chunk, overlap):
    path = vocabulary_file(bpe.RANKS)
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.load_ranks(path), special_tokens={})
    encoded = bpe.encode(docs, path, chunk, overlap)
    got = encoded.select("doc_id", "ids", bpe.decode_ids("ids", path).alias("data")).collect()
    want = [(str(r.doc_id), library.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in docs.collect()]
    assert sorted((str(r.doc_id), r.ids, bytes(r.data)) for r in got) == sorted(want)


def test_pipeline_decodes_stored_ids(spark, docs, capsys):
    ids = corpus_pipeline.encode(spark, docs, "")
    ids.explain()
    # One Python worker a task: encoding isn't part of the plan any more.
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    want = {(str(r.doc_id), hashlib.sha256((r.text or "").encode()).hexdigest()) for r in docs.collect()}
    assert {(str(r.doc_id), r.decoded_sha256) for r in ids.collect()} == want


@pytest.mark.parametrize("most", [1, 2, 50_257, 2 ** 31, 2 ** 60])
def test_packing_round_trip(most):
    pick = np.random.default_rng(most)
    for size in (0, 1, 59, 1023, 1025, 5000):
        ids = pick.integers(0, most, size)
        ids[pick.random(size) < 0.5] = 0
        words, offsets = packed_ids.pack(ids)
        assert (packed_ids.unpack(words) == ids).all()
        for group, start in enumerate(offsets[:-1]):
            assert (packed_ids.unpack(words[start:offsets[group + 1]]) == ids[1024 * group:1024 * group + 1024]).all()


def test_files_hold_the_ids_in_order(spark, docs, tmp_path):
    path = vocabulary_file(packed_ids.TOKENIZER)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    packed_ids.write_ids(docs, path, f"file://{tmp_path}/ids")
    got = packed_ids.read_ids(spark, f"file://{tmp_path}/ids").orderBy("start").collect()
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start = 0
    for row, found in zip(rows, got, strict=True):
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 0]
        assert (found.doc_id, found.start, np.frombuffer(found.ids, "<u4").tolist()) == (row.doc_id, start, ids)
        start += len(ids)


def test_small_batches_hold_the_same_values():
    texts = pa.array(["a" * 50, None, "", "b" * 300, "c"])
    parts = list(small_batches(iter([texts, texts[:0]]), 100))
    assert pa.concat_arrays(parts).equals(texts) and max(map(len, parts)) == 1
    lists = pa.array([[1, 2, 3], [], [4] * 90, [5]])
    assert [x for part in small_batches(iter([lists]), 100) for x in part.to_pylist()] == lists.to_pylist()


def test_strings_are_encoded_once_while_they_are_kept(monkeypatch):
    monkeypatch.setattr(spans, "KEPT_WORDS", 3)
    asked = []

    def encode(strings):
        asked.append(strings.to_pylist())
        return pa.array([s.encode() for s in strings.to_pylist()], pa.large_binary())

    known = spans.KnownIds(encode)
    for strings in (["a", "b"], ["b", "c"], ["d", "b"], ["b", "a"]):
        assert known(pa.array(strings, pa.large_string())).to_pylist() == [s.encode() for s in strings]
    assert asked == [["a", "b"], ["c"], ["d"], ["a"]]  # only b had occurred again when there were four


def test_any_white_space_between_words(monkeypatch):
    """Random texts, made up for the test, looked up a few at a time and with few words kept."""
    monkeypatch.setattr(spans, "KEPT_WORDS", 40)
    monkeypatch.setattr(spans, "LOOKUP_CHARS", 200)
    path, pick = vocabulary_file(packed_ids.TOKENIZER), random.Random(3)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    pieces = [" ", " ", " ", "\n", "\n", "\t", "\r", "\x0b", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "\0", "word", "it's", "à", "42", "...", "語", "Ā", "x"]
    texts = ["".join(pick.choices(pieces, k=pick.randrange(12))) for _ in range(4000)]
    packed_ids.load_encoder.cache_clear()
    got = packed_ids.load_encoder(path)(texts)
    packed_ids.load_encoder.cache_clear()
    assert [ids.tolist() for ids in got] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
