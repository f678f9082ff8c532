"""Composite-key tuples: lexicographic comparison, range filters and JSON encoding.

A key tuple is an ordered list of column values.  Comparisons are expanded to
``(a > x) OR (a = x AND b > y) ...`` so that SQL three-valued logic applies (a
NULL component can make the result NULL) and so that the predicate reaches the
Parquet scan as pushed filters.  A struct comparison would order NULL first and
would not be pushed down.

Stored checkpoints keep tuples as positional JSON arrays.  For ordering such
text, :func:`json_tuple_order_key` maps it to an array of structs that Spark
compares element by element, numbers numerically and strings by code point,
with a shorter prefix first.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(value: Any) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _expand(cols: Sequence[Any], values: Sequence[Any], strict_op, last_op) -> Column:
    n = min(len(cols), len(values))
    if n == 0:
        raise ValueError("tuple comparison needs at least one component")
    cols = [F.col(c) if isinstance(c, str) else c for c in cols[:n]]
    values = [_as_col(v) for v in values[:n]]
    terms = []
    for i in range(n):
        prefix = [cols[j] == values[j] for j in range(i)]
        op = last_op if i == n - 1 else strict_op
        term = op(cols[i], values[i])
        for eq in reversed(prefix):
            term = eq & term
        terms.append(term)
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def tuple_gt(cols: Sequence[Any], values: Sequence[Any], or_equal: bool = False) -> Column:
    """``cols > values`` (or ``>=``) lexicographically over the shorter length."""
    return _expand(cols, values, lambda a, b: a > b, (lambda a, b: a >= b) if or_equal else (lambda a, b: a > b))


def tuple_lt(cols: Sequence[Any], values: Sequence[Any], or_equal: bool = False) -> Column:
    """``cols < values`` (or ``<=``) lexicographically over the shorter length."""
    return _expand(cols, values, lambda a, b: a < b, (lambda a, b: a <= b) if or_equal else (lambda a, b: a < b))


def key_range_condition(keys: Sequence[str], start: Sequence[Any] | None = None,
                        end: Sequence[Any] | None = None) -> Column:
    """``start < key <= end``; a missing bound is open.  NULL keys never pass."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    if start is not None:
        cond = cond & tuple_gt(keys, start)
    if end is not None:
        cond = cond & tuple_lt(keys, end, or_equal=True)
    return cond


def key_range_filter(df, keys: Sequence[str], start=None, end=None):
    """Keep rows whose composite key lies in ``(start, end]``."""
    return df.filter(key_range_condition(keys, start, end))


# ---------------------------------------------------------------------------
# JSON tuples

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _variant_kind(e: Column) -> Column:
    t = F.schema_of_variant(e)
    return (F.when(t == "VOID", 0)
            .when(t == "BOOLEAN", 1)
            .when(t.isin(*_INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), 2)
            .when(t == "STRING", 3)
            .otherwise(4))


def json_array_variants(text: Column) -> Column:
    """``array<variant>`` of a JSON array text; NULL for non-arrays and broken JSON."""
    return F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")


def json_tuple_order_key(text: Column) -> Column:
    """An orderable array of structs for a JSON tuple text.

    Elements compare by kind (null, boolean, number, string, nested), then
    numbers by value and strings by code point.  Arrays compare element by
    element and a shorter prefix sorts first.  Spacing in the text is ignored.
    """
    def element(e):
        kind = _variant_kind(e)
        return F.struct(
            kind.alias("kind"),
            F.when(kind == 2, F.try_variant_get(e, "$", "double"))
             .when(kind == 1, F.try_variant_get(e, "$", "boolean").cast("double")).alias("dbl"),
            F.when(kind == 2, F.try_variant_get(e, "$", "decimal(38,18)")).alias("num"),
            F.when(kind == 3, F.try_variant_get(e, "$", "string"))
             .when(kind == 4, F.to_json(e)).alias("str"),
        )
    return F.transform(json_array_variants(text), element)


def json_tuple_length(text: Column) -> Column:
    """Number of elements of a JSON array text, NULL when it is not an array."""
    arr = json_array_variants(text)
    return F.when(arr.isNotNull(), F.size(arr)).cast("int")


def json_tuple_number(text: Column, index: int) -> Column:
    """Element ``index`` of a JSON tuple as a double, NULL unless it is a JSON number."""
    e = F.try_variant_get(F.try_parse_json(text), f"$[{index}]", "variant")
    return F.when(_variant_kind(e) == 2, F.try_variant_get(e, "$", "double"))


def json_tuple_bigint(text: Column, index: int) -> Column:
    """Element ``index`` when it is a JSON integer in the signed 64-bit range, else NULL."""
    e = F.try_variant_get(F.try_parse_json(text), f"$[{index}]", "variant")
    return F.when(F.schema_of_variant(e).isin(*_INTEGER_TYPES), F.try_variant_get(e, "$", "bigint"))


def json_tuple_string(text: Column, index: int) -> Column:
    """Element ``index`` when it is a JSON string (unquoted), else NULL."""
    e = F.try_variant_get(F.try_parse_json(text), f"$[{index}]", "variant")
    return F.when(F.schema_of_variant(e) == "STRING", F.try_variant_get(e, "$", "string"))


def json_tuple_value(text: Column, index: int, key_type: str) -> Column:
    """Element ``index`` as a key column's type, NULL when it is no value of that type."""
    if key_type.upper() in _INTEGER_TYPES:
        return json_tuple_bigint(text, index).try_cast(key_type)
    if key_type in ("string", "date") or key_type.startswith("timestamp"):
        return json_tuple_string(text, index).try_cast(key_type)
    if key_type in ("float", "double"):
        return json_tuple_number(text, index).cast(key_type)
    return F.try_variant_get(F.try_parse_json(text), f"$[{index}]", "string").try_cast(key_type)


def key_tuple_json(*cols: Any) -> Column:
    """Encode key columns as a compact positional JSON array, NULL as ``null``."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("variant") for c in cols]
    return F.to_json(F.array(*parts))


def compact_json(text: Column) -> Column:
    """Re-serialize JSON text without spaces (numbers may be re-spelled)."""
    return F.to_json(F.try_parse_json(text))
