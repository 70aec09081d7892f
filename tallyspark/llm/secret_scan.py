"""Finding credentials in texts, with a random forest that removes false positives.

Patterns find what is assigned to a name such as ``password``, passwords in links, and every long run of
characters with a digit in it: tokens and keys, but also card numbers, checksums, file names and links. The
forest tells them apart by length, changes between kinds of characters, the share that dictionary words cover,
signs of a path, and the words around. The dictionary holds the words that most documents use.

It learns from findings whose context settles what they are: a quoted value assigned to a name such as
``api_key`` is a credential; a number, a link or what is called a checksum is none. Each is seen again without
its quotes, and without all context, so that the value itself counts too. The rest is judged by the forest,
which Spark trains and applies in the JVM, as all else here.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.texts import read_texts, stored

MIN_LENGTH = 16
#: Characters looked at on either side.
CONTEXT = 40

SECRET_NAME = r"(?i)(?:token|secret|password|passwd|pwd|api[ _-]?key|access[ _-]?key|private[ _-]?key|bearer|credential)"
HARMLESS_NAME = r"(?i)(?:sha-?[0-9]*|md5|checksum|digest|commit|revision|uuid|isbn|card|account|version|href|src)"
#: Keys that their form gives away.
KNOWN_FORM = r"^(?:A[KS]IA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|AIza[A-Za-z0-9_-]{35})$"

_ASSIGNED = SECRET_NAME + r"[\"']?\s{0,3}[=:]\s{0,3}"
#: The value of a secret name, quoted or not; the password of a link; any long run with a digit. A name before = is context.
CANDIDATE = "|".join((
    rf"(?<=[\"'])(?<={_ASSIGNED}[\"'])[^\"'\r\n]{{4,200}}+(?=[\"'])",
    rf"(?<=[=:\s])(?<={_ASSIGNED})[^\s\"'&,;<>]{{4,}}+",
    r"(?<=:)(?<=://[^\s:/@]{0,36}:)[^\s/@]+(?=@)",
    rf"(?<![A-Za-z0-9_/+.@-])(?=[A-Za-z_/+.-]*[0-9])[A-Za-z0-9_/+.-]{{{MIN_LENGTH},}}+={{0,2}}(?!@)"))
#: Words of file names, links and settings. What mostly consists of them settles nothing.
TECHNICAL_WORDS = ("(?i)" + "|".join((
    "access", "account", "admin", "archive", "article", "build", "client", "config", "content", "default", "document",
    "download", "example", "file", "html", "http", "image", "index", "library", "local", "module", "name", "package",
    "page", "project", "public", "release", "report", "resource", "sample", "script", "server", "service", "source",
    "static", "test", "update", "upload", "user", "version")))

#: The dictionary has so many words of the corpus, each of 4 to 12 letters.
DICTIONARY_SIZE = 3000

#: At most so many settled findings train the forest, those with the lowest hashes.
TRAINING_ROWS = 20_000
TREES, DEPTH = 20, 6
THRESHOLD = 0.5


def findings(docs: DataFrame) -> DataFrame:
    """(doc_id, secret, before, after): each candidate and the text around it."""
    found = docs.select("doc_id", "text", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("secrets"))
    around = found.where(F.size("secrets") > 0).select("doc_id", "secrets", F.split("text", CANDIDATE).alias("kept"))
    each = around.select("doc_id", "kept", F.posexplode("secrets").alias("i", "secret"))
    return each.select("doc_id", "secret", F.expr(f"right(kept[i], {CONTEXT})").alias("before"),
                       F.expr(f"left(kept[i + 1], {CONTEXT})").alias("after"))


def any_of(words: list[str]) -> str:
    """A pattern for the longest of ``words`` at a place. Words share the letters that they begin with, so each is read once."""
    tails: dict[str, list[str]] = {}
    for word in words:
        tails.setdefault(word[:1], []).append(word[1:])
    branches = "|".join(letter + any_of(rest) for letter, rest in sorted(tails.items()) if letter)
    return (f"(?:{branches})" + "?" * ("" in tails)) if branches else ""


def dictionary(docs: DataFrame, size: int = DICTIONARY_SIZE) -> list[str]:
    """The words that stand in most documents, counted in all of them; those of a single document are none."""
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), "[^a-z]+"))).alias("word"))
    counts = words.where(F.length("word").between(4, 12)).groupBy("word").count().where("count > 1")
    return [row.word for row in counts.orderBy(F.col("count").desc(), "word").limit(size).collect()]


def features(words: list[str]) -> dict[str, Column]:
    """What the forest sees of a finding; ``words`` are those of the dictionary."""
    secret, before, after = F.col("secret"), F.col("before"), F.col("after")
    size = F.length(secret)

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(secret, pattern, "")) / size

    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(secret, "[a-z]", "a"), "[A-Z]", "B"), "[0-9]", "0")
    return {
        "size": size.cast("double"),
        "changes": F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) / size,
        "digits": share("[0-9]"), "capitals": share("[A-Z]"), "hex": share("[0-9a-fA-F]"), "words": share("(?i)" + any_of(words)),
        "technical": share(TECHNICAL_WORDS),
        "path": share("[/.]"),
        "linked": before.rlike(r"(?:/|www\.)$").cast("double"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$").cast("double"),
        "quoted": (before.rlike("[\"']$") & after.rlike("^[\"']")).cast("double"),
        "secret_word": before.rlike(SECRET_NAME).cast("double"),
        "harmless_word": before.rlike(HARMLESS_NAME).cast("double"),
    }


def settled() -> Column:
    """1 for a sure credential, 0 for a sure false positive, null for what the context leaves open."""
    before, secret = F.col("before"), F.col("secret")
    named = before.rlike(SECRET_NAME + r"[\"']?\s*[=:]\s*[\"']?$") & ((F.col("quoted") == 1) | secret.rlike(r"^[^()]*[0-9][^()]*$"))
    password = before.rlike(r"://[^\s:/@]*:$") & F.col("after").startswith("@")
    prose = before.rlike(r":\s+$") & secret.rlike(r"^[A-Za-z][a-z]*[.!?]*$")
    harmless = (F.col("digits") == 1) | (F.col("linked") == 1) | before.rlike(HARMLESS_NAME + r"[\"']?\s*[=:]?\s*[\"']?$")
    return (F.when(password | secret.rlike(KNOWN_FORM) | (named & (F.col("technical") < 0.3)), 1.0).when(harmless | prose, 0.0))


def with_hidden_context(sample: DataFrame) -> DataFrame:
    """Each row three times: as it is, without quotes, and without anything from around the value."""
    hidden = ((), ("quoted",), ("quoted", "assigned", "linked", "secret_word", "harmless_word"))
    copies = F.array(*(F.struct(*(F.lit(0.0).alias(c) if c in names else F.col(c) for c in sample.columns)) for names in hidden))
    return sample.select(F.explode(copies).alias("row")).select("row.*")


def secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secret, before, after, probability): settled credentials, and what the forest takes for one.

    A text without candidates, null or empty, has no row. Each occurrence has its own. Where the texts
    settle no finding, or all of them alike, no forest can be trained, and the settled credentials are
    the result.
    """
    # Candidates are found again for the verdict rather than stored: no table may hold credentials in clear.
    looks = features(dictionary(docs))
    seen = findings(docs).withColumns(looks).withColumn("label", settled())
    inputs = VectorAssembler(inputCols=list(looks), outputCol="features")
    labelled = (seen.where("label is not null").dropDuplicates(["secret", "before"])
                .orderBy(F.xxhash64("secret", "before"), "secret", "before").limit(TRAINING_ROWS))
    sample = stored(labelled.select("label", *looks), "labelled-findings")
    result = ["doc_id", "secret", "before", "after", "probability"]
    if sample.select("label").distinct().count() < 2:
        return seen.where("label = 1").withColumn("probability", F.lit(1.0)).select(result)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7).fit(inputs.transform(with_hidden_context(sample)))
    judged = forest.transform(inputs.transform(seen)).withColumn(
        "probability", F.when(F.col("label") == 1, 1.0).otherwise(vector_to_array("probability")[1]))
    return judged.where(F.col("probability") >= THRESHOLD).select(result)


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """All rows of ``docs`` with all columns, each credential in ``text`` replaced by ``mark``."""
    held = secrets(docs).groupBy(F.col("doc_id").alias("holder")).agg(F.collect_set("secret").alias("held"))
    # The longest first, so that one which is part of another leaves nothing behind.
    longest = F.transform(F.reverse(F.array_sort(F.transform(held["held"], lambda s: F.struct(F.length(s).alias("n"), s.alias("s"))))),
                          lambda x: x["s"])
    # A short one may be part of ordinary words, which stay.
    whole = lambda secret: F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Za-z0-9])"))
    text = F.aggregate(longest, docs["text"], lambda text, secret: F.when(
        F.length(secret) < MIN_LENGTH, F.regexp_replace(text, whole(secret), F.lit(re.escape(mark)))).otherwise(F.replace(text, secret, F.lit(mark))))
    joined = docs.join(held, docs["doc_id"].eqNullSafe(held["holder"]), "left")
    clean = F.when(held["held"].isNull(), docs["text"]).otherwise(text).alias("text")
    return joined.select(*(clean if c == "text" else docs[f"`{c}`"] for c in docs.columns))


def secrets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The credentials in documents, by digest and length: the report must not leak them."""
    found = secrets(read_texts(spark, source_dir, "documents"))
    return found.select("doc_id", F.sha2("secret", 256).alias("secret_sha256"), F.length("secret").alias("length"), "probability")
