"""Dense vectors as ``array<double>``: parsing printed text, measures, pooling.

Measures are left folds over the elements in index order (``aggregate`` over
``zip_with``). Every path of the library that scores vectors -- these Column
expressions and the NumPy block scorer in :mod:`sentra.operators.scoring` --
adds the terms in the same order with the same IEEE operations, so a pair gets
the same bits wherever it is scored and ties stay ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON number syntax.
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# A bracketed list with no nested brackets, e.g. "[0.1, -2e-3]".
_FLAT_LIST = r"^\[[^\[\]]*\]$"
# The saved tuple form "([[0.1, 0.2]], 7)": a one-row batch and a token count.
_WRAPPED = r"^\(\s*\[\s*(\[[^\[\]]*\])\s*\]\s*,\s*(-?[0-9]+)\s*\)$"
_WS_EDGES = r"^\s+|\s+$"


def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, _WS_EDGES, "")


def _list_text(text: Column) -> Column:
    t = _strip_ws(text)
    return (F.when(t.rlike(_FLAT_LIST), t)
            .when(t.rlike(_WRAPPED), F.regexp_extract(t, _WRAPPED, 1)))


def parse_vector(text: Column) -> Column:
    """``array<double>`` from '[a, b, ...]' or '([[a, b, ...]], n)'; null otherwise.

    Every element must be a JSON number; text is never evaluated.
    """
    lst = _list_text(text)
    inner = lst.substr(F.lit(2), F.length(lst) - 2)
    parts = F.split(inner, ",")
    valid = F.forall(parts, lambda x: _strip_ws(x).rlike(f"^{NUMBER_PATTERN}$"))
    return F.when(lst.isNotNull() & valid, F.from_json(lst, "array<double>"))


def wrapped_token_count(text: Column) -> Column:
    """The count ``n`` of the '([[...]], n)' form when the vector parses; else null."""
    t = _strip_ws(text)
    return F.when(t.rlike(_WRAPPED) & parse_vector(text).isNotNull(),
                  F.regexp_extract(t, _WRAPPED, 2).try_cast("int"))


def vector_text(vec: Column) -> Column:
    """Print a vector as '[a, b, ...]' text that :func:`parse_vector` reads back exactly."""
    return F.when(vec.isNotNull(), F.regexp_replace(F.to_json(vec), ",", ", "))


def _fold(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def inner_product(a: Column, b: Column) -> Column:
    return _fold(F.zip_with(a, b, lambda x, y: x * y))


def squared_norm(a: Column) -> Column:
    return _fold(F.transform(a, lambda x: x * x))


def cosine_from_parts(ip: Column, sq_a: Column, sq_b: Column) -> Column:
    denom = F.sqrt(sq_a) * F.sqrt(sq_b)
    return F.when((sq_a == 0) | (sq_b == 0), F.lit(0.0)).otherwise(ip / denom)


def cosine_similarity(a: Column, b: Column) -> Column:
    """a.b / (|a| |b|); 0 when either norm is 0. Higher is nearer."""
    return cosine_from_parts(inner_product(a, b), squared_norm(a), squared_norm(b))


def euclidean_distance(a: Column, b: Column) -> Column:
    """sqrt(sum (a_i - b_i)^2). Lower is nearer."""
    return F.sqrt(_fold(F.zip_with(a, b, lambda x, y: (x - y) * (x - y))))


def manhattan_distance(a: Column, b: Column) -> Column:
    """sum |a_i - b_i|. Lower is nearer."""
    return _fold(F.zip_with(a, b, lambda x, y: F.abs(x - y)))


def mean_pool(tokens: Column, mask: Column) -> Column:
    """Element-wise mean of the token vectors whose mask is 1 (padding ignored)."""
    kept = F.transform(
        F.filter(F.arrays_zip(tokens.alias("t"), mask.alias("m")), lambda z: z["m"] == 1),
        lambda z: z["t"])
    n = F.size(kept)
    return F.when(n > 0, F.transform(
        F.element_at(kept, 1),
        lambda _x, i: F.aggregate(kept, F.lit(0.0).cast("double"),
                                  lambda acc, row: acc + F.element_at(row, i + 1)) / n))


def cls_pool(tokens: Column, mask: Column) -> Column:
    """The vector of the first token whose mask is 1; null if there is none."""
    kept = F.filter(F.arrays_zip(tokens.alias("t"), mask.alias("m")), lambda z: z["m"] == 1)
    return F.get(kept, F.lit(0))["t"]


def concat_pool(tokens: Column, mask: Column) -> Column:
    """First-token vector followed by the masked mean: twice the width."""
    return F.concat(cls_pool(tokens, mask), mean_pool(tokens, mask))
