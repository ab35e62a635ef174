"""Edge-case tests for date, parsing, binning, random and text column expressions."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql.functions import array, avg, corr, lit
from pyspark.sql.types import BooleanType, DoubleType, LongType

from tablewright.functions import classes, dates, text, values
from tablewright.functions.columns import column, finite_or_null
from tablewright.functions.randomness import choice, uniform


@pytest.fixture
def check(table):
    """Return a helper that asserts an expression on column `x` maps each input to its expected output."""

    def assert_expression(data_type: str, expression, cases: list[tuple]) -> None:
        input_df = table(f"x {data_type}", [(value,) for value, _ in cases])
        assert [row[0] for row in input_df.select(expression).collect()] == [
            expected for _, expected in cases
        ]

    return assert_expression


def test_column_escapes_special_characters(table):
    assert table("`a.b c``d` int", [(1,)]).select(column("a.b c`d")).first()[0] == 1


def test_finite_or_null(check):
    check(
        "double",
        finite_or_null("x"),
        [
            (1.5, 1.5),
            (math.nan, None),
            (math.inf, None),
            (-math.inf, None),
            (None, None),
        ],
    )


def test_parses_mixed_date_formats(check):
    leap_day = datetime.date(2016, 2, 29)
    valid = [
        ("20160229T000000", leap_day),
        (" 2/29/2016 ", leap_day),
        ("02/29/2016", leap_day),
        ("00010101", datetime.date(1, 1, 1)),
    ]
    invalid = [
        "20150229",
        "20161301",
        "00000101",
        "2/29/16",
        "2/29/2016x",
        "2/29/2016\n",
        "\t20160229",
        "",
        None,
    ]
    check(
        "string",
        dates.parse_mixed_date("x"),
        valid + [(date_str, None) for date_str in invalid],
    )


def test_month_of_year(check):
    check(
        "int",
        dates.month_of_year("x"),
        [(201712, 12), (-201703, 3), (-(2**31), 48), (None, None)],
    )


def test_days_between_rounds_down(check):
    start = datetime.datetime(2020, 3, 8, 12)
    offsets = [(86_399.999999, 0), (86_400, 1), (-0.000001, -1), (0, 0)]
    cases = [
        (start + datetime.timedelta(seconds=seconds), days) for seconds, days in offsets
    ]
    check(
        "timestamp_ntz",
        dates.days_between(lit(str(start)), "x"),
        [*cases, (None, None)],
    )


def test_strict_parsing(check):
    check(
        "string",
        values.parse_as("x", LongType()),
        [("+7", 7), ("-007", -7), (" 7", None), ("7.0", None), ("9" * 20, None)],
    )
    check(
        "string",
        values.parse_as("x", DoubleType()),
        [(".5", 0.5), ("1e3", 1e3), ("1e999", None), ("NaN", None), ("1d", None)],
    )
    check(
        "string",
        values.parse_as("x", BooleanType()),
        [("TRUE", True), ("false", False), ("yes", None), ("1", None)],
    )


def test_recoding(check):
    recoded = values.recode("x", equal_to={"QC - West": "W"}, containing={"QC": "QC"})
    check(
        "string",
        recoded,
        [("QC - West", "W"), ("QC - East", "QC"), ("qc", "qc"), (None, None)],
    )
    check(
        "string",
        values.map_values("x", {"a": 1}),
        [("a", 1), ("b", None), (None, None)],
    )
    check(
        "double",
        values.nonzero_flag("x"),
        [(0.0, 0), (-0.0, 0), (-3.0, 1), (None, None)],
    )


def test_yearly_rank(check):
    cases = [
        ("2014 #3", 3),
        ("2016 # 10 ", 10),
        ("2011 #3", 0),
        ("2014 #3 #4", 0),
        ("2014", 0),
        ("\n", 0),
        (None, 0),
    ]
    check("string", values.extract_yearly_rank("x", range(2012, 2017)), cases)


def test_bins_are_right_closed(check):
    in_range = [(0.5, "a"), (1.0, "a"), (1.5, "b"), (2.0, "b")]
    out_of_range = [(2.1, None), (math.nan, None), (None, None)]
    check(
        "double",
        classes.bin_label("x", [0, 1, 2]),
        [(0.0, None), *in_range, *out_of_range],
    )
    check(
        "double",
        classes.bin_label("x", [0, 1, 2], include_lowest=True),
        [(0.0, "a"), *in_range, *out_of_range],
    )
    check(
        "double",
        classes.bin_letter("x", [1, 1, 2]),
        [(-9.0, "a"), (1.0, "a"), (1.5, "c"), (9.0, "d"), (None, None)],
    )


def test_argmax_threshold_and_confidence_band(check):
    check(
        "array<double>",
        classes.argmax_class("x", ["p", "q", "r"]),
        [([0.2, 0.4, 0.4], "q"), ([0.5, 0.0, 0.5], "p")],
    )
    check(
        "double",
        array(
            classes.apply_threshold("x"), classes.apply_threshold("x", inclusive=True)
        ),
        [(0.5, [0, 1]), (0.6, [1, 1])],
    )
    check(
        "double",
        classes.confidence_band("x"),
        [(0.0, 0), (0.3, 3), (0.7, 7), (0.99, 9), (1.0, 9), (None, None)],
    )


def test_random_samples_are_uniform_and_uncorrelated(spark):
    samples = spark.range(20_000).select(
        uniform("id", 1, "a").alias("a"),
        uniform("id", 1, "b").alias("b"),
        uniform("id", 2, "a").alias("c"),
        "id",
    )
    mean, *correlations = samples.agg(
        avg("a"), *(corr("a", other) for other in ("b", "c", "id"))
    ).first()
    assert abs(mean - 0.5) < 0.01 and max(map(abs, correlations)) < 0.03
    counts = dict(
        spark.range(20_000).groupBy(choice("id", 10, 1, "a")).count().collect()
    )
    assert sorted(counts) == list(range(10)) and min(counts.values()) > 1_800


def test_tokenization_and_normalization(check):
    homoglyphs = "a\N{KELVIN SIGN}b\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
    check(
        "string",
        text.tokenize_ascii("x"),
        [
            ("Lot7a don't CAFÉ", ["lot", "a", "don", "t", "caf"]),
            (homoglyphs, ["a", "b"]),
        ],
    )
    mixed_scripts = "A CAFÉ x_1 水漏 e\N{COMBINING ACUTE ACCENT}te"
    check(
        "string",
        text.tokenize_unicode("x"),
        [(mixed_scripts, ["café", "x_1", "水漏", "te"]), ("", [])],
    )
    check(
        "string",
        text.normalize_category("x"),
        [("\t New  York\N{NO-BREAK SPACE} \n", "new  york"), (" ", "")],
    )
    check(
        "string",
        text.shorten_stretches("x"),
        [("verrrry good", "verry good"), ("o" * 100_000, "oo")],
    )


def test_inflected_forms_share_a_stem(table):
    families = [
        "leak leaks leaked leaking",
        "drip drips dripped dripping",
        "damage damages damaged damaging",
        "dry dried",
        "property properties",
        "loss losses",
        "spill spilled",
        "quick quickly",
        "need needs needed",
        "ring rings",
    ]
    words = table(
        "family int, word string",
        [(n, word) for n, family in enumerate(families) for word in family.split()],
    )
    stems = words.select("family", text.stem_word("word")).distinct().collect()
    assert len(stems) == len({stem for _, stem in stems}) == len(families)


def test_padding_keeps_the_last_tokens(check):
    check(
        "array<int>",
        text.pad_tokens("x", 3),
        [
            ([], [0, 0, 0]),
            ([7], [0, 0, 7]),
            ([1, 2, 3], [1, 2, 3]),
            ([1, 2, 3, 4], [2, 3, 4]),
        ],
    )
