"""Filter interactions against applying every order to every document."""

from collections import Counter
from itertools import permutations

from tallyspark.llm.filter_audit import audit_filters

CLEAN = " ".join(f"word{i}" for i in range(60))
TEXTS = [CLEAN, CLEAN, "short", "SHORT", None, "", "a b " * 40, "a # " * 40, CLEAN + " 100%", CLEAN.upper(), CLEAN.upper(),
         "same " * 60 + "&", CLEAN.replace("word", "\x85 "), "\n".join("AB" for _ in range(70)), "short"]


def failing(texts):
    """The failed filters of each (doc_id, source, text), worked out one by one."""
    found = []
    for doc_id, _, text in texts:
        text = text or ""
        words = text.encode().split()
        fails = set()
        if len(words) < 50:
            fails.add("A")
        if len(set(words)) * 100 < 65 * len(words):
            fails.add("B")
        if 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text):
            fails.add("C")
        if any(c in "#$%&*|" for c in text):
            fails.add("D")
        if any((other or "") == text and other_id is None and doc_id is not None
               or (other or "") == text and None not in (other_id, doc_id) and other_id < doc_id for other_id, _, other in texts):
            fails.add("E")
        found.append(fails)
    return found


def test_every_order_is_as_if_applied(spark):
    texts = [(i, ["web", "books", None][i % 3], text) for i, text in enumerate(TEXTS)]
    texts += [texts[0], texts[3], (None, "web", CLEAN), (None, "", "no id")]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 12)] + [(3, None, None), (3, 1, 0), (99, 1, 1), (None, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    docs = spark.createDataFrame([(*row, 0) for row in texts], "doc_id long, source string, text string, failed int")
    got = {(r.part, r.filter_order, r.step): r[3:] for r in
           audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    fails, want, shapley = failing(texts), {}, Counter()
    for part in ("web", "books", ""):
        own = [(doc_id, f) for (doc_id, source, _), f in zip(texts, fails) if (source or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                shapley[part, letter] += len(gone)
                want[part, order, step] = (
                    len(left), len(gone), sum(letter in f for _, f in own) - len(gone), sum(f == {letter} for _, f in own),
                    sum(i is not None and i in good for i, _ in gone), sum(i is not None and i in toxic for i, _ in gone))
    assert got == {(part, order, step): (*row, shapley[part, order[step - 1]]) for (part, order, step), row in want.items()}


def test_an_empty_table_has_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
