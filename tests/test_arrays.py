"""JSON array splitting, lenient casts, columns and name/value pairs."""

import json

import pytest
from pyspark.sql import functions as F

from keystride.functions import arrays as A


@pytest.mark.parametrize("text, items", [
    ('[1e20, 3.0, "007", "cat", [1, 2], {"a": 1}, null, true]',
     ["1e20", "3.0", '"007"', '"cat"', "[1,2]", '{"a":1}', "null", "true"]),
    ('[ "a b" , "x,]" ]', ['"a b"', '"x,]"']),
    ('["q\\"uote", "\\u00e9"]', ['"q\\"uote"', '"\\u00e9"']),
    ("[]", []), ("[ ]", []),
    ("7", None), ('{"a": 1}', None), ("[1,2", None), ("[1,2] x", None), ("[NaN]", None), (None, None),
])
def test_split_keeps_spelling_and_rejects_non_arrays(text, items):
    assert A.split_json_array(text) == items


def test_split_has_no_cap_on_length():
    text = json.dumps(list(range(70000)))
    assert len(A.split_json_array(text)) == 70000


def test_column_splits_like_the_function(spark):
    # texts made up for the test, many of them broken on purpose
    parts = ["1", "-0", "01", "1.", "-2.50E+3", "1e5", '"a, \\"b\\" ]"', '"\\u00e9\\/"', '"\\x"', '"tab\there"', '"\U0001f600"', "true", "nul", "NaN",
             "null", "[ ]", "{ }", '[1, "x  y" , null]', '{"k" : 1, "l  m":"n  o" }', '{"k"}', '{1:2}', "[1,]", "[[1, [2]], {}]", '{"a": {"b": [ 1 ]}}', "", " "]
    texts = [f"[{a},{b}]" for a in parts for b in parts] + [f" \n[ {a} ]\t" for a in parts] + [f"[{a}" for a in parts] + parts
    texts += [None, "[1] x", "x [1]", "[1]\n\n", "[1]\u00a0", "[1\u20282]", "[" + "1, " * 300_000 + "2]", '["' + 'a\\n' * 300_000 + '"]',
              "[[" + '"b" ,' * 300_000 + "2]]"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r.id: r.v for r in df.select("id", A.json_array_items(F.col("text")).alias("v")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == A.split_json_array(text), (text or "")[:80]


def test_lenient_casts_follow_the_rules(spark):
    # element text -> signed, unsigned
    cases = [
        ("10", 10, 10), ("-20", -20, 18446744073709551596), ('"cat"', 0, 0), ("40000000", 40000000, 40000000),
        ('"2024-01-01 00:00:00"', 2024, 2024), ("2.5", 3, 3), ("-2.5", -3, 18446744073709551613),
        ('"  42abc"', 42, 42), ('"-17"', -17, 18446744073709551599), ('"12.7"', 12, 12), ('"007"', 7, 7),
        ('""', 0, 0), ('"0x1F"', 0, 0), ("true", 1, 1), ("false", 0, 0), ("null", None, None),
        ("[1]", 0, 0), ('{"a":1}', 0, 0), ("18446744073709551615", None, 18446744073709551615),
        ("9223372036854775807", 9223372036854775807, 9223372036854775807),
        ("-9223372036854775809", None, None), ("1e20", None, None), ("1.5e3", 1500, 1500), ("-1", -1, 2 ** 64 - 1),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "e string")
    got = df.select("e", A.lenient_bigint(F.col("e")).alias("s"), A.lenient_unsigned(F.col("e")).alias("u")).collect()
    by_text = {r.e: (r.s, None if r.u is None else int(r.u)) for r in got}
    for text, signed, unsigned in cases:
        assert by_text[text] == (signed, unsigned), text


def test_array_to_columns_and_pairs(spark):
    df = spark.createDataFrame([(1, '["a", 2, null, "x"]'), (2, "[1.50]"), (3, "broken"), (4, None)],
                               "id long, a string")
    got = {r.id: (r.c0, r.c1, r.c2) for r in A.array_to_columns(df, "a", ["c0", "c1", "c2"], ["id"]).collect()}
    assert got == {1: ("a", "2", None), 2: ("1.50", None, None), 3: (None, None, None), 4: (None, None, None)}


def test_ordered_collect_is_the_inverse_of_array_rows(spark):
    df = spark.createDataFrame([(1, 2, 20), (1, 1, None), (1, 3, 30), (2, 1, 5)], "g long, o long, v long")
    got = {r.g: (r.n, r.payloads) for r in A.ordered_collect(df, "v", ["o"], ["g"]).collect()}
    assert got == {1: (3, "[null,20,30]"), 2: (1, "[5]")}


def test_numbers_of_any_length_keep_their_array():
    from keystride.functions.arrays import split_json_array
    long = "9" * 5_000
    assert split_json_array(f"[1, {long}, 2.50]") == ["1", long, "2.50"]


def test_deeply_nested_arrays_keep_their_elements():
    from keystride.functions.arrays import _deep_json, split_json_array
    deep = "[" * 200_000 + "]" * 200_000
    assert split_json_array(f'[1, {deep}, {{"a": {deep}}}]') == ["1", deep, '{"a":' + deep + "}"]
    assert split_json_array(f"[1, {deep}") is None and split_json_array(f"[{deep} 2]") is None
    assert split_json_array('{"a": ' + deep + "}") is None
    good = ['[]', '{}', ' [1, -2.5e3, "a,]", null, {"k": [true], "l": {}}] ', '"x"', "3"]
    bad = ['', '[', ']', '[1,]', '[,1]', '{"a"}', '{"a":}', '{1:2}', '{"a":1,}', '[1 2]', '[1]]', '["a]', '[}', '[01]', '[NaN]', '1,2', '[1:2]']
    assert all(map(_deep_json, good)) and not any(map(_deep_json, bad))


def test_ordered_collect_joins_by_a_separator(spark):
    df = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (1, 3, None), (2, 1, None)], "g int, o int, v string")
    got = {r.g: (r.n, r.payloads) for r in A.ordered_collect(df, "v", ["o"], ["g"], sep="; ").collect()}
    assert got == {1: (3, "a; b"), 2: (1, "")}
