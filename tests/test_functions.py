"""Tests for casts, exact money arithmetic, UTC dates, CSV parsing and sketches. The malformed values are synthetic."""

import csv
import io
import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import array, array_compact, col, count, desc, lit

from cartlake.entities import DOUBLE, INTEGER, TIME
from cartlake.functions.casts import from_text, to_export_time, to_text
from cartlake.functions.csv_text import (
    ends_inside_quotes,
    get_field_value,
    split_raw_fields,
)
from cartlake.functions.numbers import Money, rounded_ratio
from cartlake.functions.sketches import distinct_estimate, distinct_sketch
from cartlake.functions.times import days_between, utc_date, utc_month
from tests.support import at, create_df, rows_of, settings


def evaluate(spark, column_fn, values, data_type="string") -> list:
    """Apply a column function to each value and collect the results."""
    result_df = create_df(
        spark, [(value,) for value in values], f"value {data_type}"
    ).select(column_fn(col("value")))
    return [result for (result,) in rows_of(result_df)]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


INTEGER_CASES = {
    "7": 7,
    " +02\t": 2,
    "2.7": 2,
    "-1.9": -1,
    "1.": 1,
    ".5": 0,
    "-.5": 0,
    "2147483647.9": 2147483647,
    "-2147483648": -2147483648,
    **dict.fromkeys(
        ["", " ", "2x", "1.x", "1e2", "1.0e2", "2147483648", "1,5", "1.2.3", None]
    ),
}

DOUBLE_CASES = {
    " 12.5 ": 12.5,
    "1250e-2": 12.5,
    "1d": 1.0,
    "2F": 2.0,
    "NaN": "NaN",
    "-Infinity": -math.inf,
    "1e400": math.inf,
    "+.5": 0.5,
    "1.": 1.0,
    **dict.fromkeys(
        [
            "",
            " ",
            "12,50",
            "$12.50",
            "9 units",
            "n/a",
            "0x1p3",
            "inf",
            "-INF",
            "nan",
            ".",
            None,
        ]
    ),
}

TIMESTAMP_CASES = {
    "2024-07-05 10:11:12": at("2024-07-05 10:11:12"),
    " 2024-03-10T02:30:00.25\n": at("2024-03-10 02:30:00.25"),
    "2024-01-05T10:11:12Z": at("2024-01-05 10:11:12"),
    "2024-01-05 10:11:12.5-03:00": at("2024-01-05 13:11:12.5"),
    "2024-01-05T10:11+02:00": at("2024-01-05 08:11"),
    "2024-01-05 10:11": at("2024-01-05 10:11"),
    "2024-01-05": at("2024-01-05"),
    "2024-02": at("2024-02-01"),
    "1900": at("1900-01-01"),
    **dict.fromkeys(
        [
            "",
            "n/a",
            "now",
            "12:30",
            "12:30:00Z",
            "05/01/2024 10:11",
            "05-01-2024",
            "2023-02-29",
            None,
        ]
    ),
}


@pytest.mark.usefixtures("either_mode")
@pytest.mark.parametrize(
    ("kind", "cases"),
    [(INTEGER, INTEGER_CASES), (DOUBLE, DOUBLE_CASES), (TIME, TIMESTAMP_CASES)],
)
def test_from_text_casts_or_returns_null(spark, kind, cases):
    assert (
        dict(zip(cases, evaluate(spark, lambda text: from_text(text, kind), cases)))
        == cases
    )


def test_integer_parsing_matches_non_ansi_cast(spark):
    texts = [
        "".join(characters)
        for length in range(5)
        for characters in product("19.-+ e", repeat=length)
    ]
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        expected = evaluate(spark, lambda text: text.cast("int"), texts)
    assert evaluate(spark, lambda text: from_text(text, INTEGER), texts) == expected


def test_export_timestamps_require_exact_format(spark):
    invalid = ["2024-01-05T10:11:12", "2024-1-5 10:11:12", "2024-01-05"]
    invalid += [" 2024-01-05 10:11:12", "2024-01-05 10:11:12\n"]
    invalid += [
        "2024-01-05 24:00:00",
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "",
        None,
    ]
    assert evaluate(spark, to_export_time, invalid) == [None] * len(invalid)
    assert evaluate(spark, to_export_time, ["2024-02-29 23:59:59"]) == [
        at("2024-02-29 23:59:59")
    ]


def test_timestamps_are_formatted_in_utc_with_fractional_seconds(spark):
    texts = [
        "2024-07-01 00:00:00",
        "2024-03-10 02:30:00.000001",
        "1969-12-31 23:59:59.5",
    ]
    assert evaluate(
        spark, lambda ts: to_text(ts, TIME), [*map(at, texts), None], "timestamp"
    ) == [*texts, ""]


def test_date_functions_use_utc(spark):
    timestamps = [
        at("2024-03-01 00:00:00"),
        at("2024-02-29 23:59:59.999999"),
        at("1969-12-31 23:59:59"),
        None,
    ]
    dates, months = (
        evaluate(spark, column_fn, timestamps, "timestamp")
        for column_fn in (utc_date, utc_month)
    )
    assert dates == [date(2024, 3, 1), date(2024, 2, 29), date(1969, 12, 31), None]
    assert months == [date(2024, 3, 1), date(2024, 2, 1), date(1969, 12, 1), None]
    assert evaluate(
        spark,
        lambda ts: days_between(ts, lit(timestamps[0])),
        timestamps[:2],
        "timestamp",
    ) == [0, 1]


def round_to_cents(amount: Decimal) -> float:
    return float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.usefixtures("either_mode")
def test_money_sums_and_means_match_decimal_arithmetic(spark):
    rng = Random(1)
    groups = [
        [
            Decimal(rng.randint(-bound, bound) * 5) / 1000
            for _ in range(rng.randint(1, 6))
        ]
        for bound in (3, 10**3, 10**9)
        for _ in range(300)
    ]
    amounts_df = create_df(
        spark,
        [(n, float(x)) for n, group in enumerate(groups) for x in group],
        "n int, amount double",
    )
    total = Money.of("amount").sum()
    actual_df = (
        amounts_df.repartition(5)
        .groupBy("n")
        .agg(total.rounded(), total.rounded_mean(count("*")))
        .orderBy("n")
    )
    assert rows_of(actual_df) == [
        (n, round_to_cents(sum(g)), round_to_cents(sum(g) / len(g)))
        for n, g in enumerate(groups)
    ]


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([None], (None, None)),
        ([1.0, None], (1.0, 1.0)),
        ([1.0, math.nan], ("NaN", "NaN")),
        ([1.0, -math.inf], (-math.inf, -math.inf)),
        ([math.inf, -math.inf], ("NaN", "NaN")),
        ([1e300, 1e300], (2e300, 1e300)),
    ],
)
def test_money_handles_nulls_and_extreme_values(spark, amounts, expected):
    total = Money.of("amount").sum()
    df = create_df(spark, [(amount,) for amount in amounts], "amount double")
    assert rows_of(df.agg(total.rounded(), total.rounded_mean(count("amount")))) == [
        expected
    ]


def test_ratios_round_half_away_from_zero(spark):
    cases = [
        (201, 200, 1.01),
        (-201, 200, -1.01),
        (2009, 2000, 1.0),
        (-1, 1000, 0.0),
        (1, 0, None),
        (None, 1, None),
    ]
    df = create_df(spark, [case[:2] for case in cases], "top long, bottom long")
    assert rows_of(df.select("*", rounded_ratio(col("top"), col("bottom"), 2))) == cases


def test_field_splitting_matches_python_csv_reader(spark):
    texts = [
        "".join(characters)
        for length in range(1, 7)
        for characters in product('a," ', repeat=length)
    ]
    texts += ['a\\,"b\\"', '"line\nbreak",é', '"' + 'long,""' * 10_000 + '",z']

    def parse_fields(text):
        return array_compact(
            array(
                *(get_field_value(split_raw_fields(text), index) for index in range(7))
            )
        )

    def parse_with_python_csv(text: str) -> list[tuple]:
        return list(map(tuple, csv.reader(io.StringIO(text, newline=""))))

    assert dict(zip(texts, evaluate(spark, parse_fields, texts))) == {
        text: parse_with_python_csv(text)[0] for text in texts
    }
    assert evaluate(spark, ends_inside_quotes, texts) == [
        len(parse_with_python_csv(text + "\nnext")) == 1 for text in texts
    ]


def test_sketches_count_empty_strings_but_not_nulls(spark):
    estimate = distinct_estimate(distinct_sketch(col("value")))
    assert evaluate(spark, lambda _: estimate, ["", "", "a", "A", None]) == [3]
    assert evaluate(spark, lambda _: estimate, [None]) == [0]


def test_estimates_do_not_depend_on_row_order_or_duplicates(spark):
    distinct_df = spark.range(50_000, numPartitions=1)
    variants = [
        distinct_df,
        distinct_df.sortWithinPartitions(desc("id")),
        distinct_df.union(distinct_df).repartition(7),
    ]
    (estimate,) = {
        df.agg(distinct_estimate(distinct_sketch(col("id")))).first()[0]
        for df in variants
    }
    assert estimate == pytest.approx(50_000, rel=0.03)
