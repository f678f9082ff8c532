"""JSON arrays to rows and columns, with lenient integer casts.

:func:`json_array_items` splits a JSON array text into its top-level elements,
each kept as compact JSON text spelled exactly as in the input (``1e20``,
``3.0`` and ``"007"`` keep their form; white space outside strings is dropped).
Spark's JSON readers re-serialize numbers, so arrays are split by patterns.  Only
arrays with deeply nested elements, and texts that look like arrays but are broken,
go through an Arrow-batched pandas UDF; everything else is built-in column expressions.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keystride._shipping import ship_by_value

ship_by_value(__name__)

# a JSON string, one structural character, or a run of scalar characters
_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\[\]{},:]|[^\s\[\]{},:"]++')

_BLANK = " \t\n\r"


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _scalar(token: str) -> bool:
    try:
        json.loads(token, parse_constant=_reject_constant, parse_int=str, parse_float=str)
    except ValueError:
        return False
    return True


def _deep_json(text: str) -> bool:
    """Whether a text is JSON, however deeply nested."""
    opened, want, at = [], "value", 0
    for m in _TOKEN.finditer(text):
        tok = m.group()
        if text[at:m.start()].strip(_BLANK):
            return False
        at = m.end()
        if tok in ("]", "}"):
            fits = want in (",", "item" if tok == "]" else "member") and opened and opened.pop() + tok in ("[]", "{}")
            want = ","
        elif want == ",":
            fits = tok == "," and opened
            want = "key" if fits and opened[-1] == "{" else "value"
        elif want == ":":
            fits, want = tok == ":", "value"
        elif want in ("key", "member"):
            fits, want = tok[0] == '"' and _scalar(tok), ":"
        elif tok in ("[", "{"):
            opened.append(tok)
            fits, want = True, "item" if tok == "[" else "member"
        else:
            fits, want = _scalar(tok), ","
        if not fits:
            return False
    return want == "," and not opened and not text[at:].strip(_BLANK)


def split_json_array(text: str | None) -> list[str] | None:
    """Top-level elements of a JSON array text as compact JSON; None if not an array."""
    if text is None:
        return None
    try:
        # numbers stay text: their length has no limit
        parsed = json.loads(text, parse_constant=_reject_constant, parse_int=str, parse_float=str)
    except ValueError:
        return None
    except RecursionError:
        parsed = [] if text.lstrip(_BLANK)[0] == "[" and _deep_json(text) else None
    if not isinstance(parsed, list):
        return None
    items: list[str] = []
    current: list[str] = []
    depth = 0
    for m in _TOKEN.finditer(text):
        tok = m.group()
        c = tok[0]
        if c == "[" or c == "{":
            depth += 1
            if depth == 1:
                continue
        elif c == "]" or c == "}":
            depth -= 1
            if depth == 0:
                break
        elif c == "," and depth == 1:
            items.append("".join(current))
            current = []
            continue
        current.append(tok)
    if current:
        items.append("".join(current))
    return items


# the JSON grammar as Java patterns; possessive loops take texts of any length without recursion
_GAP = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_SIMPLE = rf"(?:{_STRING}|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false|null)"


def _listed(item: str) -> str:
    """Any number of items between commas, with white space around each."""
    return rf"{_GAP}(?:{item}{_GAP}(?:,{_GAP}{item}{_GAP})*+)?+"


_MEMBER = rf"{_STRING}{_GAP}:{_GAP}{_SIMPLE}"
_ELEMENT = rf"(?:{_SIMPLE}|\[{_listed(_SIMPLE)}\]|\{{{_listed(_MEMBER)}\}})"
_SHALLOW_ARRAY = rf"\A{_GAP}\[{_listed(_ELEMENT)}\]{_GAP}\z"


@F.pandas_udf(T.ArrayType(T.StringType()))
def _split_any(texts: pd.Series) -> pd.Series:
    return texts.map(split_json_array)


def json_array_items(text: Column) -> Column:
    """:func:`split_json_array` as a column; Python sees only arrays that the patterns can't split."""
    shallow = text.rlike(_SHALLOW_ARRAY)
    inside = F.substring(text, F.instr(text, "[") + 1, F.length(text))
    found = F.regexp_extract_all(inside, F.lit(_ELEMENT), F.lit(0))
    compact = F.transform(found, lambda e: F.when(
        F.substring(e, 1, 1).isin("[", "{"), F.regexp_replace(e, rf"({_STRING})|[ \t\r\n]++", "$1")).otherwise(e))
    rest = F.when(~shallow & text.rlike(rf"\A{_GAP}\["), text)
    return F.when(shallow, compact).otherwise(_split_any(rest))


def element_json_type(e: Column) -> Column:
    """JSON type of an element text: integer, double, string, boolean, null, array, object."""
    first = F.substring(e, 1, 1)
    return (F.when(first == '"', "string")
            .when(first == "[", "array")
            .when(first == "{", "object")
            .when(e.isin("true", "false"), "boolean")
            .when(e == "null", "null")
            .when(e.rlike(r"^-?[0-9]+$"), "integer")
            .otherwise("double"))


def _unquoted(e: Column) -> Column:
    """The text of a JSON string; only strings with escapes are parsed."""
    return F.when(e.contains("\\"), F.try_variant_get(F.try_parse_json(e), "$", "string")).otherwise(
        F.substring(e, F.lit(2), F.length(e) - 2))


def element_text(e: Column) -> Column:
    """Element as text: strings unquoted and unescaped, JSON null as NULL, others as spelled."""
    return F.when(F.substring(e, 1, 1) == '"', _unquoted(e)).when(e != "null", e)


_INT64_MIN = -(2 ** 63)
_INT64_MAX = 2 ** 63 - 1
_UINT64_MAX = 2 ** 64 - 1


def _lenient_decimal(e: Column) -> Column:
    """Lenient integer value before range checks, as decimal(38,0):
    numbers rounded half away from zero, booleans 1/0, strings their leading
    integer (0 when none), arrays and objects 0, JSON null NULL."""
    first = F.substring(e, 1, 1)
    leading = F.regexp_extract(_unquoted(e), r"^\s*([+-]?[0-9]+)", 1)
    number = (F.when(first == '"', F.when(leading == "", "0").otherwise(leading))
              .when(first.isin("[", "{") | (e == "false"), "0")
              .when(e == "true", "1")
              .when(e != "null", e))
    return number.try_cast("decimal(38,0)")


def lenient_bigint(e: Column) -> Column:
    """Element cast to a signed 64-bit integer without ever failing; out of range is NULL."""
    d = _lenient_decimal(e)
    return F.when(d.between(F.lit(_INT64_MIN), F.lit(_INT64_MAX)), d.cast("bigint"))


def lenient_unsigned(e: Column) -> Column:
    """Element cast to an unsigned 64-bit integer: values in [-2^63, 2^64-1] pass and
    negatives wrap by adding 2^64."""
    d = _lenient_decimal(e)
    in_range = d.between(F.lit(_INT64_MIN), F.lit(str(_UINT64_MAX)).cast("decimal(38,0)"))
    wrapped = F.when(d < 0, d + F.lit(str(2 ** 64)).cast("decimal(38,0)")).otherwise(d)
    return F.when(in_range, wrapped.cast("decimal(20,0)"))


def array_rows(df: DataFrame, col: str, keep: list[str], cast: str = "json") -> DataFrame:
    """One row per element: ``keep`` columns, ``element_ord`` (from 0) and ``v``.

    ``cast`` is ``json`` (compact element text), ``bigint`` or ``unsigned``.
    NULL, empty arrays, other JSON values and broken JSON give no rows; there is
    no cap on array length."""
    exploded = df.select(*keep, F.posexplode(json_array_items(F.col(col))).alias("element_ord", "_e"))
    if cast == "json":
        v = F.col("_e")
    elif cast == "bigint":
        v = lenient_bigint(F.col("_e"))
    elif cast == "unsigned":
        v = lenient_unsigned(F.col("_e"))
    else:
        raise ValueError(f"unknown cast {cast!r}")
    return exploded.select(*keep, F.col("element_ord").cast("int"), v.alias("v"))


def array_to_columns(df: DataFrame, col: str, names: list[str], keep: list[str]) -> DataFrame:
    """Spread the leading elements of a positional JSON array over ``names``;
    missing or null elements are NULL and surplus elements are dropped."""
    items = json_array_items(F.col(col))
    with_items = df.select(*keep, items.alias("_items"))
    return with_items.select(*keep, *[element_text(F.get(F.col("_items"), i)).alias(n)
                                      for i, n in enumerate(names)])


def ordered_collect(df: DataFrame, value: str, order: list[str], by: list[str], sep: str | None = None) -> DataFrame:
    """Fold each group's values into a compact JSON array in ``order`` (NULL as null),
    with ``n`` its length: the inverse of :func:`array_rows`.  With ``sep``, ``payloads`` is
    the values' text joined by it instead, without the NULLs.  A group becomes one value,
    which has to fit a task's memory."""
    pairs = F.array_sort(F.collect_list(F.struct(*[F.col(o) for o in order], F.col(value).alias("_v"))))
    agg = df.groupBy(*by).agg(pairs.alias("_p"))
    if sep is None:
        folded = F.to_json(F.transform(F.col("_p"), lambda s: s["_v"].cast("variant")))
    else:
        folded = F.array_join(F.transform(F.col("_p"), lambda s: s["_v"].cast("string")), sep)
    return agg.select(*by, F.size("_p").cast("bigint").alias("n"), folded.alias("payloads"))
