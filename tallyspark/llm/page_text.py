"""The main text of web pages, by a linear-chain conditional random field over their blocks.

A page is cut into leaf blocks: the text between the tags of two block elements. The field labels each as
article or not, from the innermost landmark around it, its tag and its text, and from the label before it.
It is trained on pages whose own markup labels them, with an ``article`` or ``main`` element. A block's
tag and text count where it has no landmark; to learn them, every training page is seen a second time
with its landmarks hidden.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.texts import read_texts

#: Pages that train the field, those with the lowest hashes of their text.
TRAINING_PAGES = 200
STEPS, RATE, DECAY = 100, 1.0, 1e-3

BLOCK_TAGS = frozenset("""address article aside blockquote body button dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section select summary table tbody
    td textarea tfoot th thead title tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE_TAGS = frozenset(("article", "main"))
OTHER_TAGS = frozenset("aside button dialog fieldset footer form head header menu nav select textarea title".split())
#: Words in a class or id that mark what is around an article.
OTHER_WORDS = re.compile(
    r"(?i)(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|foot\w*|masthead|menu|modal|nav\w*|"
    r"newsletter|notices?|pagination|popup|promo\w*|related|replies|reply|respond|share|sharing|side-?bar|social|"
    r"sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])")

#: Class words on how a page is set up, not on what an element holds.
SETUP_WORDS = re.compile(r"(?i)(?<![\w-])(?:(?:has|no|with|without)-[\w-]+|[\w-]+-(?:open|closed|enabled|disabled))(?![\w-])")

#: Tags, comments and elements without text of their own. Each match ends at the latest where the page does, and gives
#: nothing back, so that broken markup takes no longer than sound markup. As in browsers, an unfinished tag hides the rest.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<svg(?:\s[^>]*+)?(?<=/)>|"
    r"<(?P<raw>script|style|noscript|template|svg|iframe)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+(?:>|\Z)|\Z)|"
    r"<[!?][^>]*+(?:>|\Z)|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)"
    r"(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Numbers of characters, with zeros before them, and those too large for any character.
_ZEROS, _NO_CHARACTER = re.compile("&#0++(?=[0-9])"), re.compile("&#[0-9]{8,}+;?")

FEATURES = ("always", "in_article", "in_other", "heading", "list", "paragraph", "up_to_3_words", "up_to_10_words",
            "over_30_words", "sentence", "mostly_links", "copyright")
LANDMARKS = slice(1, 3)


class Block(NamedTuple):
    text: str
    features: tuple[bool, ...]


def landmark(tag: str, attributes: str, nested: bool = False) -> str:
    """What an element says about the text in it: "article", "other" or nothing.

    Its tag counts before its class, but for an article ``nested`` in another, which may be a comment.
    """
    if tag == "main" or tag == "article" and not nested:
        return "article"
    if tag in ("html", "body"):
        return ""
    names = " ".join(filter(None, (name for found in _NAMES.findall(attributes) for name in found)))
    if tag in OTHER_TAGS or OTHER_WORDS.search(SETUP_WORDS.sub("", names)):
        return "other"
    return "article" if tag in ARTICLE_TAGS else ""


class Element(NamedTuple):
    """An open element, with what its text needs to know of the elements around it."""

    tag: str
    landmark: str = ""
    block: str = ""
    in_article: bool = False


def decoded(text: str) -> str:
    """``text`` with its character references decoded, numbers of any length among them."""
    if "&#" in text:
        text = _NO_CHARACTER.sub("\N{REPLACEMENT CHARACTER}", _ZEROS.sub("&#", text))
    return html.unescape(text)


def page_blocks(page: str | None) -> list[Block]:
    """The blocks of a page that hold text, in page order, with character references decoded.

    Takes time in proportion to the length of the page, however its tags are nested or left open.
    """
    page = page or ""
    blocks: list[Block] = []
    opened = [Element("")]
    count: Counter[str] = Counter()  # open elements by tag
    parts: list[str] = []
    linked = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            tag, inside, words = opened[-1].block, opened[-1].landmark, text.count(" ") + 1
            blocks.append(Block(text, (
                True, inside == "article", inside == "other", tag[:1] == "h" and tag[1:].isdigit(), tag in ("li", "dd", "dt"),
                tag == "p", words <= 3, words <= 10, words > 30, text[-1] in ".!?…。", 2 * linked > len(text),
                "©" in text)))
        linked = 0

    def end_element(tag: str) -> None:
        while True:
            last = opened.pop().tag
            count[last] -= 1
            if last == tag:
                return

    for found in _MARKUP.finditer(page):
        text = decoded(page[at:found.start()])
        parts.append(text)
        linked += len(text) if count["a"] else 0
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag in BLOCK_TAGS:
            end_block()
        elif tag == "br":
            parts.append(" ")
        if found["end"]:
            if count[tag]:
                end_element(tag)
        elif tag not in VOID_TAGS and not found["attributes"].endswith("/"):
            if tag in ("p", "li") and any(tag == other.tag for other in opened[-3:]):  # closed by the next one
                end_element(tag)
            around = opened[-1]
            own = landmark(tag, found["attributes"], around.landmark == "other" or around.in_article) or around.landmark
            opened.append(Element(tag, own, tag if tag in BLOCK_TAGS else around.block, around.in_article or own == "article"))
            count[tag] += 1
    parts.append(decoded(page[at:]))
    end_block()
    return blocks


def seen(features: list[tuple[bool, ...]], landmarks: bool = True) -> np.ndarray:
    """Features as the field gets them: a landmark stands alone, and can be hidden."""
    x = np.array(features, float).reshape(-1, len(FEATURES))
    if not landmarks:
        x[:, LANDMARKS] = 0
    x[x[:, LANDMARKS].any(axis=1), LANDMARKS.stop:] = 0
    return x


class Field(NamedTuple):
    """Weights of features for the label 1 against 0, and of a label after another."""

    weights: np.ndarray
    follows: np.ndarray

    def labels(self, features: np.ndarray) -> list[int]:
        """The likeliest labels of a page's blocks, by Viterbi's algorithm."""
        if not len(features):
            return []
        (stay0, rise), (fall, stay1) = self.follows.tolist()
        first, *rest = (features @ self.weights).tolist()
        zero, one, back = 0.0, first, []
        for score in rest:
            from_one = (zero + stay0 < one + fall, zero + rise < one + stay1)
            zero, one = max(zero + stay0, one + fall), max(zero + rise, one + stay1) + score
            back.append(from_one)
        found = [int(one > zero)]
        for from_one in reversed(back):
            found.append(int(from_one[found[-1]]))
        return found[::-1]


def train(pages: list[tuple[np.ndarray, np.ndarray]]) -> Field:
    """Fit a field to (features, labels) of pages by gradient ascent on the likelihood of their labels.

    Pages are padded to the longest; forward and backward sums run over all of them at once.
    """
    count, longest = len(pages), max(len(labels) for _, labels in pages)
    x, y, real = np.zeros((count, longest, len(FEATURES))), np.zeros((count, longest), int), np.zeros((count, longest), bool)
    for i, (features, labels) in enumerate(pages):
        x[i, :len(labels)], y[i, :len(labels)], real[i, :len(labels)] = features, labels, True
    pairs = real[:, 1:]
    changes = np.array([[(pairs & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    weights, follows, total = np.zeros(len(FEATURES)), np.zeros((2, 2)), real.sum()
    for _ in range(STEPS):
        scores = np.stack([np.zeros((count, longest)), x @ weights], axis=2)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + follows, axis=1)
        for t in range(longest - 2, -1, -1):
            later = np.logaddexp.reduce(follows + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], later, 0)
        whole = np.logaddexp.reduce(ahead + behind, axis=2)
        ones = np.exp(ahead[:, :, 1] + behind[:, :, 1] - whole) * real
        both = np.exp(ahead[:, :-1, :, None] + follows + (scores + behind)[:, 1:, None, :] - whole[:, 1:, None, None])
        weights = weights + RATE * (np.einsum("pt,ptf->f", y * real - ones, x) / total * 10 - DECAY * weights)
        follows = follows + RATE * ((changes - (both * pairs[:, :, None, None]).sum((0, 1))) / total * 10 - DECAY * follows)
    return Field(weights, follows)


def labels_by_text(page: list[tuple[bool, ...]]) -> np.ndarray:
    """Labels for a page that marks no article: from its first to its last longer sentence, without links and what is marked as other."""
    blocks = [dict(zip(FEATURES, block)) for block in page]
    usable = [not (b["in_other"] or b["mostly_links"] or b["copyright"]) for b in blocks]
    sentences = [i for i, b in enumerate(blocks) if usable[i] and b["sentence"] and not b["up_to_10_words"]]
    return np.array([bool(sentences) and ok and sentences[0] <= i <= sentences[-1] for i, ok in enumerate(usable)], int)


def labelled_pages(pages: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of a bounded sample of the pages that mark their article, with and without landmarks.

    Where no page does, the sample is of all pages, labelled by their text.
    """
    @F.arrow_udf(T.ArrayType(T.ArrayType(T.BooleanType())))
    def features(batch: pa.Array) -> pa.Array:
        return pa.array([[b.features for b in page_blocks(page)] for page in batch.to_pylist()], pa.list_(pa.list_(pa.bool_())))

    def sample(some: DataFrame) -> list[list[tuple[bool, ...]]]:
        hashed = some.select("html", F.xxhash64("html").alias("hash"))
        lowest = [row.hash for row in hashed.select("hash").distinct().orderBy("hash").limit(TRAINING_PAGES).collect()]
        chosen = hashed.where(F.col("hash").isin(lowest)).select("hash", features("html").alias("f"))
        return [row.f for row in chosen.groupBy("hash").agg(F.any_value("f").alias("f")).orderBy("hash").collect() if row.f]

    found = [(page, np.array([block[LANDMARKS.start] for block in page], int))
             for page in sample(pages.where(F.col("html").rlike(r"(?i)<(?:article|main)[\s>]")))]
    if not any(labels.any() for _, labels in found):
        found = [(page, labels_by_text(page)) for page in sample(pages.where("html is not null"))]
    return [(seen(page, landmarks), labels) for landmarks in (True, False) for page, labels in found]


def page_texts(pages: DataFrame, field: Field) -> DataFrame:
    """(page_id, url, text): the article of each page, its blocks joined by spaces; empty where there is none.

    A null page counts as empty. Each row is treated by itself, so repeated pages give equal rows.
    """
    @F.arrow_udf(T.StringType())
    def article(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = []
            for page in batch.to_pylist():
                blocks = page_blocks(page)
                labels = field.labels(seen([block.features for block in blocks]))
                texts.append(" ".join(block.text for block, label in zip(blocks, labels) if label))
            yield pa.array(texts, pa.string())

    return pages.select("page_id", "url", article("html").alias("text"))


def page_texts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page, by a field trained on a sample of them."""
    pages = read_texts(spark, source_dir, "pages")
    sample = labelled_pages(pages)
    field = train(sample) if sample else Field(np.zeros(len(FEATURES)), np.zeros((2, 2)))
    return page_texts(pages, field).withColumn("n_chars", F.length("text").cast("long"))
