"""Column functions checked against plain-Python models of the same rules."""

import json
import re
import unicodedata
import urllib.parse

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatehouse.functions import (bearer_token, dashboard_name, email_syntax_ok, fold_key,
                                 is_blank, json_integer, json_object, json_string,
                                 json_string_list, lower_domain, utc_day, utc_hour_start)
from gatehouse.functions.paths import percent_decode


def one_column(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def python_token(header, query):
    token = header.split(" ")[1] if header is not None and header.startswith("Bearer ") and \
        len(header.split(" ")) > 1 else (None if header is not None and header.startswith("Bearer ")
                                         else query)
    return token or None


def test_bearer_token_cases(spark):
    cases = [("Bearer a b", "q"), ("Bearer  a", "q"), ("bearer a", "q"), ("Bearer ", "q"),
             (None, "q"), (None, ""), ("Basic xyz", None), ("Bearer a", None), ("Bearer\ta", "q"),
             ("Bearer A-b_c", ""), ("", "q")]
    df = spark.createDataFrame(cases, "h string, q string")
    got = [r[0] for r in df.select(bearer_token(F.col("h"), F.col("q"))).collect()]
    assert got == [python_token(h, q) for h, q in cases]
    assert got[:3] == ["a", None, "q"]


def python_object(text):
    """The strict reading: exactly one JSON object, last of repeated keys wins."""
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


ODD_JSON = ['{"a": 1}', '{"a": 1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', ' {"a": "s"} \n',
            '{"a": "}{"}', '{"a": 1}]', '[1]', '"s"', '12', 'null', '{"a": 1, "a": 2}', '',
            '{"a": [1, {"b": "]"}]}', '{"a": 1} "}', '{"a":1}] {"b":2}', '{"a": "\\u00e9"}',
            '{', '{"a":}', '{"a": 1} {"b"', '{"a": [}', '{}', '  {} ']


def test_json_object_is_strict(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    got = one_column(spark, ODD_JSON + [None], lambda c: json_object(c).isNotNull())
    assert got == [python_object(t) is not None for t in ODD_JSON + [None]]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.dictionaries(st.sampled_from(["a", "b", "sub"]),
                    st.one_of(st.integers(-5, 10**12), st.text(max_size=5), st.none(),
                              st.lists(st.text(max_size=3), max_size=2)), max_size=3)
    .map(json.dumps),
    st.text(alphabet='{}[]":, ab1', max_size=12)), min_size=1, max_size=20))
def test_json_object_matches_python_reader(spark, texts):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    got = one_column(spark, texts, lambda c: json_object(c).isNotNull())
    assert got == [python_object(t) is not None for t in texts]


def test_typed_fields(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    texts = ['{"s": "x", "n": 5, "d": "17", "l": ["a", "b"]}', '{"s": 5, "n": "x", "d": " 17", "l": ["a", 1]}',
             '{"s": null, "n": 1.5, "d": "", "l": []}', '{"n": 99999999999999999999, "l": ["a", null]}',
             '{"s": "a\\"b", "n": true, "l": "a"}']
    df = spark.createDataFrame([(t,) for t in texts], "v string").select("v", json_object(F.col("v")).alias("o"))
    got = [tuple(r) for r in df.select(json_string(F.col("o"), "s"), json_integer(F.col("o"), "n", F.col("v")),
                                       json_integer(F.col("o"), "d", F.col("v")),
                                       json_string_list(F.col("o"), "l")).collect()]
    assert got[0] == ("x", 5, 17, ["a", "b"])
    assert got[1] == (None, None, None, None)
    assert got[2] == (None, None, None, [])
    assert got[3][1] == 99999999999999999999 and got[3][3] is None
    assert got[4] == ('a"b', None, None, None)


def python_fold(text):
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(c for c in decomposed if not unicodedata.combining(c)).lower()


def test_fold_key_matches_unicode_decomposition(spark):
    words = ["Peña", "Peña", "ÁDMIN", "Nómina", "nomina", "Ærø", " view_x ", "ŠŽČ", "Ḥ", None]
    assert one_column(spark, words, fold_key) == [python_fold(w) for w in words]


def test_is_blank(spark):
    values = ["", " ", "\t\n", " ", "x", " x ", None]
    assert one_column(spark, values, is_blank) == [True, True, True, True, False, False, True]


EMAIL_MODEL = re.compile(r"[^@\s]+@[^@\s.]+(\.[^@\s.]+)+")


def test_email_syntax_matches_model(spark):
    emails = ["a@b.c", "a@b", "a b@c.d", "@b.c", "a@@b.c", "a@b..c", "a@.b.c", "a@b.c.", "ä@ü.de",
              "a@b.c ", "a @b.c", "x.y+z@sub.example.org", "a@b.c@d.e"]
    got = one_column(spark, emails, email_syntax_ok)
    assert got == [EMAIL_MODEL.fullmatch(e) is not None for e in emails]


def test_lower_domain(spark):
    values = ["Ana@EXAMPLE.Com", "no-at", "A@B@C.D", None]
    assert one_column(spark, values, lower_domain) == ["Ana@example.com", "no-at", "A@B@c.d", None]


def test_dashboard_names_are_percent_decoded(spark):
    paths = ["/api/dashboard/view/Tesorer%C3%ADa", "/api/dashboard/view/Ventas%20Q4",
             "/api/dashboard/view/a+b", "/api/dashboard/view/bad%zz", "/api/users/me",
             "/api/dashboard/view/"]
    got = one_column(spark, paths, dashboard_name)
    expected = [urllib.parse.unquote(p[len("/api/dashboard/view/"):])
                if p.startswith("/api/dashboard/view/") else None for p in paths]
    assert got == expected


def test_utc_day_and_hour_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        df = spark.createDataFrame([(1704070800,), (1704067199,)], "s long").select(
            F.timestamp_seconds("s").alias("ts"))
        got = [(r[0].isoformat(), r[1]) for r in df.select(
            utc_day(F.col("ts")), F.unix_seconds(utc_hour_start(F.col("ts")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [("2024-01-01", 1704070800), ("2023-12-31", 1704063600)]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(
    st.one_of(st.none(), st.text(alphabet="Bearbsic xyz-", max_size=14)),
    st.one_of(st.none(), st.text(alphabet="qQ ", max_size=3))), min_size=1, max_size=25))
def test_bearer_token_matches_python_model(spark, pairs):
    df = spark.createDataFrame(pairs, "h string, q string")
    got = [r[0] for r in df.select(bearer_token(F.col("h"), F.col("q"))).collect()]
    assert got == [python_token(h, q) for h, q in pairs]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab@. \t é", max_size=10), min_size=1, max_size=25))
def test_email_syntax_matches_python_model(spark, emails):
    got = one_column(spark, emails, email_syntax_ok)
    assert got == [EMAIL_MODEL.fullmatch(e) is not None for e in emails]


def test_whole_numbers_as_written(spark):
    texts = ['{"n": 17.0}', '{"n": "17\\n"}', '{"n": 1e3}', '{"n": 12345678901234567890123456789012345678901}',
             '{"n": "0000000000000000000000000000000000000000000017"}', '{"n": "9999999999999999999999999999999999999999"}']
    largest = int("9" * 38)
    assert one_column(spark, texts, lambda c: json_integer(json_object(c), "n", c)) == [
        None, None, None, largest, 17, largest]


def test_nothing_may_follow_a_line_break(spark):
    assert one_column(spark, ["a@b.c", "a@b.c\n"], email_syntax_ok) == [True, False]
    assert one_column(spark, ['{"a":1}\n', '{"a":1}\u0085'], lambda c: json_object(c).isNotNull()) == [True, False]


def test_stray_percent_signs_and_all_scripts(spark):
    assert one_column(spark, ["N%C3%B3mina%", "100%25", "%zz%41+"], percent_decode) == ["N\u00f3mina%", "100%", "%zzA+"]
    assert one_column(spark, ["\u0386\u03bb\u03c6\u03b1", "\u0419\u043e\u0434"], fold_key) == [
        "\u03b1\u03bb\u03c6\u03b1", "\u0438\u043e\u0434"]
