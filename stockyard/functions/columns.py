"""Small column expressions: blank tests, NULL-safe change tests, rounding.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that makes a text "blank": space, tab, line feed, carriage
# return, form feed, vertical tab and no-break space.
BLANK_PATTERN = "^[ \\t\\n\\r\\f\\u000B\\u00A0]*$"
# The narrower set used when reading raw zone geometry: space, tab, line feed
# and carriage return.
BLANK_PATTERN_BASIC = "^[ \\t\\n\\r]*$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c, pattern: str = BLANK_PATTERN) -> Column:
    """True for an empty or white-space-only text; NULL stays NULL."""
    return col_of(c).rlike(pattern)


def is_missing(c, pattern: str = BLANK_PATTERN) -> Column:
    """True for NULL, empty or white-space-only text; never NULL."""
    c = col_of(c)
    return c.isNull() | c.rlike(pattern)


def is_present(c, pattern: str = BLANK_PATTERN) -> Column:
    return ~is_missing(c, pattern)


def differs(a, b) -> Column:
    """NULL-safe inequality (``a IS DISTINCT FROM b``)."""
    return ~col_of(a).eqNullSafe(col_of(b))


def any_differs(pairs) -> Column:
    """True when any (left, right) pair differs, NULLs compared as values."""
    return reduce(lambda x, y: x | y, [differs(a, b) for a, b in pairs], F.lit(False))


def round_half_up(c, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero (report rounding)."""
    return F.round(col_of(c), digits)


def round_half_even(c, digits: int) -> Column:
    """Round to ``digits`` decimals, halves to even (measurement rounding)."""
    return F.bround(col_of(c), digits)


def surrogate_key(namespace: str, *business_key) -> Column:
    """A repeatable surrogate key in UUID layout.

    md5 of the namespace (the table name) and the length-prefixed business
    key parts, so reruns and restarts give every key the same surrogate key,
    and the same key text in two tables never collides.
    """
    parts = [F.lit(namespace)]
    for c in business_key:
        c = col_of(c).cast("string")
        parts.append(
            F.when(c.isNull(), F.lit("N")).otherwise(F.concat(F.length(c).cast("string"), F.lit(":"), c))
        )
    h = F.md5(F.concat_ws("|", *parts))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def let(value, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    An array expression referenced inside a higher-order function's lambda
    would otherwise be recomputed for every element.
    """
    return F.element_at(F.transform(F.array(col_of(value)), body), 1)


def approx_distinct(c, lg_k: int = 14) -> Column:
    """Approximate distinct count with a DataSketches HLL sketch.

    The sketch aggregate merges map-side, so a group needs at most
    ``2**lg_k`` bytes of state however many rows it holds.  Small groups stay
    in the sketch's coupon-list mode, which is exact in practice (unlike
    HyperLogLog++ registers, which two nearby hashes can share), and with
    ``lg_k`` 14 large groups have about 0.8 % standard error.  Sketches can
    also be stored and unioned later (``hll_union_agg``) for roll-ups.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col_of(c), lg_k))
