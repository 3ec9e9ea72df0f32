"""Column helpers: padding, escapes, times across clock changes, truncation."""

from datetime import datetime

from pyspark.sql import functions as F

from edflow.functions import text, times


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"x {typ}").select(expr(F.col("x")).alias("y")).first()["y"]


def test_pad9(spark):
    assert one(spark, text.pad9, "123") == "000000123"
    assert one(spark, text.pad9, "1234567890") == "1234567890"
    assert one(spark, text.pad9, "-12") == "-00000012"
    assert one(spark, text.pad9, None) is None


def test_strip_and_decode(spark):
    assert one(spark, text.strip_whitespace, "\t 12  ") == "12"
    assert one(spark, text.decode_escapes, "a  \tb@047@c@059@d@092@e/nl/f g") == "a b/c;d\\e\\nf g"
    assert one(spark, text.decode_escapes, "\xa0a\u2003\u2003b c\n@047@  /nl/@") == " a b c / \\n@"
    assert one(spark, text.decode_escapes, None) is None
    assert one(spark, text.first_number, "18 mois") == 18
    assert one(spark, text.first_number, "inconnu") is None


def test_white_space_at_one_end_only(spark):
    for value, bare in (("\xa0é", "é"), ("a b\u3000", "a b"), ("é", "é"), (" \t", ""), ("", ""), (None, None)):
        assert one(spark, text.strip_whitespace, value) == bare


def test_text_around_a_separator(spark):
    for value, before, after in (("a::b::c", "a", "b::c"), ("é:b", "é:b", None), ("::", "", ""), ("", "", None), (None, None, None)):
        assert one(spark, lambda c: text.before_first(c, "::"), value) == before
        assert one(spark, lambda c: text.after_first(c, "::"), value) == after


def test_event_time_formats(spark):
    assert one(spark, times.event_time, "01/10/2025 10:14") == datetime(2025, 10, 1, 10, 14)
    assert one(spark, times.event_time, "1/9/2025 9:05") == datetime(2025, 9, 1, 9, 5)
    assert one(spark, times.event_time, "20251001101430") == datetime(2025, 10, 1, 10, 14, 30)
    for bad in ("soon", "", "31/02/2025 10:00", "01/10/2025 10:14 x", "2025-10-01 10:14", None):
        assert one(spark, times.event_time, bad) is None


def test_elapsed_minutes_across_clock_changes(spark):
    df = spark.createDataFrame(
        [
            (datetime(2025, 3, 30, 1, 30), datetime(2025, 3, 30, 3, 30)),
            (datetime(2024, 10, 27, 1, 30), datetime(2024, 10, 27, 3, 30)),
            (datetime(2025, 1, 1, 10, 0, 30), datetime(2025, 1, 1, 10, 15)),
            (datetime(2025, 1, 1, 10, 0, 30), datetime(2025, 1, 1, 9, 59)),
        ],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = [r[0] for r in df.select(times.elapsed_minutes("a", "b")).collect()]
    assert got == [60, 180, 14, -1]


def test_truncate_is_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        v = datetime(2025, 3, 30, 2, 30, 15)
        assert one(spark, lambda c: times.truncate(c, "hour"), v, "timestamp_ntz") == datetime(2025, 3, 30, 2, 0)
        assert one(spark, lambda c: times.truncate(c, "minute"), v, "timestamp_ntz") == datetime(2025, 3, 30, 2, 30)
        assert one(spark, lambda c: times.truncate(c, "week"), v, "timestamp_ntz") == datetime(2025, 3, 24)
        assert one(spark, lambda c: times.truncate(c, "month"), v, "timestamp_ntz") == datetime(2025, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_white_space_helpers_know_every_unicode_space(spark):
    spaces = [c for c in map(chr, range(1, 0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"]
    for c in spaces:
        assert c in text.WHITE_SPACE
    df = spark.createDataFrame([(f"{c}a{c}b {c}",) for c in spaces], "t string")
    got = df.select(text.strip_whitespace("t"), text.collapse_whitespace("t")).distinct().collect()
    assert {r[1] for r in got} == {" a b "} and all(r[0][0] == "a" and r[0][-1] == "b" for r in got)
