"""Text cleaning expressions for raw feeds.

Raw feeds spell a missing value three ways: NULL, ``''`` and the word ``'null'``. Numbers arrive
with units attached (``'12.4km'``, ``'32 minutes'``) and lists arrive packed in text
(``'2, 6'``). These expressions normalise them once, at the edge, so analyses see real NULLs,
numbers and arrays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_as_null(c) -> Column:
    """Trimmed text, or NULL when the value is NULL, empty or the word null in any case."""
    t = F.trim(_col(c))
    return F.when(t.isNotNull() & (t != "") & (F.lower(t) != "null"), t)


def id_list(c) -> Column:
    """Parse a comma list of integer ids into ``ARRAY<INT>``, keeping written order and repeats.

    Tokens are trimmed and empty ones dropped; a missing value gives an empty array, never NULL.
    A token that is not an integer is dropped as well (``try_cast`` yields NULL).
    """
    text = missing_as_null(c)
    tokens = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda t: F.trim(t))
    ids = F.transform(F.filter(tokens, lambda t: t != ""), lambda t: t.try_cast("int"))
    return F.filter(ids, lambda x: x.isNotNull())


def leading_decimal(c) -> Column:
    """The leading decimal number of a trimmed text (``'12.4 km'`` gives 12.4), or NULL."""
    num = F.regexp_extract(F.trim(_col(c)), r"^([0-9]+(\.[0-9]+)?)", 1)
    return F.when(num != "", num.try_cast("double"))


def leading_integer(c) -> Column:
    """The leading whole number with all its digits (``'120 mins'`` gives 120), or NULL."""
    num = F.regexp_extract(F.trim(_col(c)), r"^([0-9]+)", 1)
    return F.when(num != "", num.try_cast("int"))


def text_shape(c) -> Column:
    """The shape of a raw value: every run of digits becomes ``9`` and every run of ASCII letters
    ``a``; other characters stay (``'12.4km'`` gives ``'9.9a'``, ``'20 mins'`` gives ``'9 a'``).
    NULL stays NULL."""
    return F.regexp_replace(F.regexp_replace(_col(c), "[0-9]+", "9"), "[A-Za-z]+", "a")
