"""Canonical text forms of raw values, used where values are hashed.

Both helpers are plain column expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(c: Column) -> Column:
    """Shortest round-trip decimal text of a double in plain notation, as it is hashed into keys.

    Always has a point and never an exponent: ``12345678.9``, ``0.00001``, ``10000000.0``.  NaN and the
    infinities are ``nan``, ``inf`` and ``-inf``; NULL stays NULL.  Spark's own text has an exponent
    outside [-3, 6]; only such values, NaN and the infinities need more work.  That work stands in a
    lambda, whose code stays out of the method made for each row: Java never compiles a method of over
    8000 bytes, and a few columns would exceed that.
    """
    size = F.abs(c)
    plain = (c == 0) | ((size >= 1e-3) & (size < 1e7))
    return F.when(c.isNull() | plain, c.cast("string")).otherwise(F.element_at(F.transform(F.array(c), _unusual_text), 1))


def _unusual_text(c: Column) -> Column:
    """Text of any double but NULL; an exponent moves the digits by as many places."""
    s = c.cast("string")
    exponent = F.substring_index(s, "E", -1).try_cast("int")
    sign = F.when(F.startswith(s, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    digits = F.rtrim(F.translate(F.substring_index(s, "E", 1), "-.", ""), F.lit("0"))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    # Digits that reach beyond the point follow it.
    large = F.concat(sign, F.rpad(digits, exponent + 1, "0"), F.lit("."), F.rpad(F.substring(digits, exponent + 2, F.length(digits)), F.greatest(F.length(digits) - exponent - 1, F.lit(1)), "0"))
    return (
        F.when(F.isnan(c), F.lit("nan"))
        .when(c == float("inf"), F.lit("inf"))
        .when(c == float("-inf"), F.lit("-inf"))
        .when(~F.contains(s, F.lit("E")), s)
        .when(exponent < 0, small)
        .otherwise(large)
    )


def timestamp_text(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus ``.fraction`` without trailing zeros when non-zero.

    Spark renders a wall-clock (``timestamp_ntz``) value in exactly this form,
    independent of the session time zone.
    """
    return c.cast("timestamp_ntz").cast("string")
