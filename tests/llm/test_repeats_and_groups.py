"""Repeat removal and near-duplicate groups against brute force, on texts made up for the test."""

import random

import pytest

from tallyspark.llm.components import components
from tallyspark.llm.phrase_dedup import without_repeated_phrases
from tallyspark.llm.similar_texts import one_of_each_group, similar_texts
from tallyspark.llm.suffix_dedup import without_repeated_bytes

SCHEMA = "doc_id long, text string, runs int, starts string"


def made_up_docs():
    """Random words, with copies, shared passages, periodic and odd rows."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    passage, base = text(70), text(120).split()
    docs = [text(pick.randint(1, 150)) for _ in range(12)]
    docs += [f"{text(20)} {passage}\n{text(pick.randint(0, 30))}" for _ in range(6)]
    for _ in range(6):
        copy = list(base)
        copy[pick.randrange(len(copy))] = "changed"
        docs.append(" ".join(copy))
    docs += ["one two", "ONE  two", "ab " * 200, "x", "", None, "  \t", " ".join(base)]
    rows = [(i, t, 1, "clash") for i, t in enumerate(docs)]
    return rows + [rows[3], rows[13], (None, passage, 1, "clash"), (5, text(60), 1, "clash")]


@pytest.fixture(scope="module")
def rows():
    return made_up_docs()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def key(doc_id):
    return -1 if doc_id is None else doc_id


def test_phrases_match_brute_force(docs, rows):
    length, first = 20, {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: key(r[0])):
        words = (text or "").encode().split()
        for i in range(len(words) - length + 1):
            first.setdefault(tuple(words[i:i + length]), key(doc_id))
    want = []
    for doc_id, text, *_ in rows:
        words, gone = (text or "").encode().split(), set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i:i + length])] < key(doc_id):
                gone |= set(range(i, i + length))
        want.append((key(doc_id), len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone)))
    got = [(key(r.doc_id), r.n_words, r.n_removed, bytes(r.kept)) for r in without_repeated_phrases(docs, length, (6, 14)).collect()]
    assert sorted(got) == sorted(want)
    assert sum(r[2] for r in got) > 0


def test_bytes_match_brute_force(spark, rows):
    length, seen, want = 60, set(), []
    distinct = sorted({(key(r[0]), r[1] or "") for r in rows if r[0] != 5})
    for doc_id, text in distinct:
        data, gone = text.encode(), set()
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone |= set(range(i, i + length))
            seen.add(data[i:i + length])
        spans = sum(i in gone and i - 1 not in gone for i in range(len(data)))
        want.append((doc_id, len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone)))
    docs = spark.createDataFrame([r for r in rows if r[0] != 5], SCHEMA)
    got = {(key(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeated_bytes(docs, length, (20, 45)).collect()}
    assert sorted(got) == want


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_match_brute_force(spark, rows):
    rows = [r for r in rows if r[0] is not None and r[0] != 5]
    sets = [shingle_set(r[1]) for r in rows]
    groups = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                groups = [groups[j] if g == groups[i] else g for g in groups]
    want = {(r[0], len(s), min(x[0] for x, h in zip(rows, groups) if h == g)) for r, s, g in zip(rows, sets, groups)}
    got = similar_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == want
    assert len({g for *_, g in want}) < len(want)


def test_one_row_of_each_group_stays(docs, rows):
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert sum("changed" in (t or "") for t in texts) <= 1 and texts.count("x") == 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert without_repeated_phrases(empty).count() == without_repeated_bytes(empty).count() == similar_texts(empty).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert {(r.node, r.component) for r in components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}
