"""Column expressions shared by the operators.

Everything here is a native Spark ``Column`` so that it compiles into
whole-stage code; none of it calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number written as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  Suffixes such as "1d" or "1f",
# which Spark's cast would accept, are rejected.
_DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Spelled-out infinities that keep their value.
_INFINITY_TEXT = r"(?i)^[+-]?(inf|infinity)$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def edge_key(src: str | Column, dst: str | Column) -> Column:
    """Directed edge text ``src->dst``; a null part gives a null edge."""
    return F.concat(col(src), F.lit("->"), col(dst))


def text_to_double(c: str | Column) -> Column:
    """Read text as a decimal or exponent number after trimming spaces.

    Unparseable text becomes null; "NaN" stays NaN and infinities stay
    infinite, so callers decide what to do with them.
    """
    t = F.trim(col(c))
    parsed = t.try_cast("double")
    ok = t.rlike(_DECIMAL_TEXT) | t.rlike(_INFINITY_TEXT) | (t == F.lit("NaN"))
    return F.when(ok, parsed)


def numeric_or_zero(c: str | Column, is_text: bool, keep_infinity: bool = True) -> Column:
    """Turn a feature value into a plain double.

    Null, NaN, empty and unparseable values become 0.  Infinities pass
    through unless ``keep_infinity`` is false, in which case they become 0 too.
    """
    v = text_to_double(c) if is_text else col(c).cast("double")
    v = F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0))
    if not keep_infinity:
        v = F.when(F.abs(v) == F.lit(float("inf")), F.lit(0.0)).otherwise(v)
    return v


def chi_square(a: str | Column, s: str | Column, t: str | Column) -> Column:
    """Burst statistic ``((a - s/t) * t)^2 / (s * (t - 1))`` in doubles.

    ``a`` is the edge's count in the current tick, ``s`` its running total and
    ``t`` the number of ticks it has been active in.  The operations keep this
    order (dividing before multiplying back) so that ties between scores are
    the same as in the textbook form; an edge's first tick, or ``s = 0``,
    scores 0.
    """
    a, s, t = (col(x).cast("double") for x in (a, s, t))
    dev = (a - s / t) * t
    return F.when((s == 0) | (t == 1), F.lit(0.0)).otherwise(dev * dev / (s * (t - F.lit(1.0))))


def neg_log_pvalue(count_ge: str | Column, n_ref: str | Column) -> Column:
    """``-ln((r + 1) / (n + 1))``, written so that ``r = n`` gives +0.0."""
    r = col(count_ge).cast("double")
    n = col(n_ref).cast("double")
    return F.lit(0.0) - F.log((r + F.lit(1.0)) / (n + F.lit(1.0)))


def vector_norm(v: str | Column) -> Column:
    """Euclidean length of an array of numbers, in double precision."""
    return F.sqrt(
        F.aggregate(col(v), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    )


def l2_normalize(v: str | Column, element_type: str = "float") -> Column:
    """Scale a vector to unit length; a zero vector stays zero.

    Each element is divided by ``max(norm, 1e-12)``.
    """
    norm = F.greatest(vector_norm(v), F.lit(1e-12))
    # As an array of its own the norm is computed once, not for every element.
    norms = F.array_repeat(norm, F.size(col(v)))
    return F.zip_with(col(v), norms, lambda x, n: (x.cast("double") / n).cast(element_type))


def dot(u: str | Column, v: str | Column) -> Column:
    """Dot product of two equally long numeric arrays, in doubles."""
    return F.aggregate(
        F.zip_with(col(u), col(v), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
