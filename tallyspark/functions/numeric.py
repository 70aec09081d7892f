"""Exact rounding and ratios.

Shares and averages are reported rounded half up. Doing that on doubles goes wrong at exact
halves (1.005 is stored as 1.00499...), so ratios of whole numbers or of fixed-point money are
computed on integers: for ``n / d`` rounded to ``p`` places, the result is
``floor((2·|n|·10^p + |d|) / (2·|d|)) / 10^p`` with the sign of ``n / d``. Everything stays a
built-in decimal expression, which Spark evaluates in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_units(num, den, places: int = 2, scale: int = 0) -> Column:
    """``num / den · 10^places`` rounded half up (away from zero) to a whole number, as an exact
    ``DECIMAL(38,0)``; NULL when ``den`` is 0 or NULL.

    ``num`` and ``den`` must be whole numbers once multiplied by ``10**scale``.
    """
    factor = F.lit(10 ** scale).cast(_WHOLE)
    n = (_col(num).cast("decimal(38,%d)" % scale) * factor).cast(_WHOLE)
    d = (_col(den).cast("decimal(38,%d)" % scale) * factor).cast(_WHOLE)
    top = F.abs(n) * F.lit(2 * 10 ** places).cast(_WHOLE) + F.abs(d)
    bottom = F.abs(d) * F.lit(2).cast(_WHOLE)
    quotient = ((top - top % bottom) / bottom).cast(_WHOLE)
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    return F.when(d != 0, signed)


def rounded_ratio(num, den, places: int = 2, scale: int = 0) -> Column:
    """``num / den`` rounded half up (away from zero) to ``places`` decimals, as a double.

    ``num`` and ``den`` must be whole numbers once multiplied by ``10**scale`` (use ``scale=2``
    for cents). NULL when ``den`` is 0 or NULL.
    """
    return rounded_units(num, den, places, scale).cast("double") / F.lit(float(10 ** places))


def pct(num, den, places: int = 2, scale: int = 0) -> Column:
    """``100 · num / den`` rounded half up to ``places``; NULL when ``den`` is 0."""
    return rounded_ratio(_col(num) * F.lit(100), den, places, scale)


def round_half_up(c, places: int = 2) -> Column:
    """Round a double half up, reading it as its shortest decimal text (1.005 gives 1.01)."""
    return F.round(_col(c), places)


def money(c, places: int = 2) -> Column:
    """Round an exact decimal amount half up and type it as ``DECIMAL(18, places)``."""
    return F.round(_col(c), places).cast(f"decimal(18,{places})")


def sql_ratio(num: str, den: str, places: int = 2, scale: int = 0) -> str:
    """The rounding of :func:`rounded_ratio` written as portable SQL text (DuckDB dialect).

    Used by the reference SQL kept beside each analysis, so both sides round identically.
    """
    f = 10 ** scale
    n = f"CAST(({num}) * {f} AS HUGEINT)"
    d = f"CAST(({den}) * {f} AS HUGEINT)"
    q = f"((2 * abs({n}) * {10 ** places} + abs({d})) // (2 * abs({d})))"
    return (f"(CASE WHEN ({den}) = 0 THEN NULL "
            f"ELSE sign({n}) * sign({d}) * {q} / {10 ** places}.0 END)")


def sql_pct(num: str, den: str, places: int = 2, scale: int = 0) -> str:
    """SQL twin of :func:`pct`."""
    return sql_ratio(f"100 * ({num})", den, places, scale)
