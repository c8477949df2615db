"""Tests for numeric parsing, date handling and currency formatting."""

import random
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.functions import dates, money, numerals
from tallyhouse.schemas import INT, LONG
from tests import plain_python as plain
from tests.support import make_dataframe

NUMERIC_STRINGS = [
    *(
        " 3",
        "+4",
        ".5",
        "5.",
        "-.5",
        "1e2",
        "1E-2",
        "15e-1",
        "0e99",
        "30412.0",
        "007",
        "-0",
    ),
    *(
        "0.00005",
        "-0.00005",
        "0.000049999999999999999999999999999999999999999",
        "0." + "9" * 50,
    ),
    *(
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "9223372036854775807",
        "9223372036854775808",
    ),
    *(
        "9.223372036854775807e18",
        "99999999999999.99994",
        "99999999999999.99995",
        "1" + "0" * 60,
    ),
    *(
        "1" + "0" * 60 + "e-60",
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "2,55",
        "inf",
        "NaN",
        "0x1f",
        "1_0",
    ),
    *("1d", "\t1", "1\n", "1 2", "٣", None),
]

DATE_STRINGS = [
    *(
        "3/7/2021 9:05",
        "03/07/2021 09:05",
        "3/12/2023 2:30",
        "2/29/2024 23:59",
        "2021-03-07",
    ),
    *(
        "2021-03-07T09:05:00",
        "2021-03-07 09:05:00.5",
        "2021-03-07T09:05:00.123456",
        "1500-01-01",
    ),
    *(
        "2/29/2023 1:00",
        "13/1/2021 1:00",
        "3/7/2021 24:00",
        "3/7/21 9:05",
        "3/7/2021",
        "2021-3-7",
    ),
    *(
        "2021-03-07T09:05",
        "2021-03-07T09:05:60",
        "2021-03-07T09:05:00Z",
        " 2021-03-07",
        "2021",
    ),
    *("2021-03-07T09:05:00.1234567", "2021-03-07\n", "0000-01-01", "now", "", None),
]


def evaluate(spark, inputs, data_type, *expressions):
    df = make_dataframe(spark, [(value,) for value in inputs], f"x {data_type}")
    return [tuple(row) for row in df.select(*expressions).collect()]


def test_numeric_parsing_matches_python_reference(spark):
    rng = random.Random(1)
    fuzz_texts = [
        "".join(rng.choices("00159.e+- ", k=rng.randint(1, 5))) for _ in range(3000)
    ]
    texts = NUMERIC_STRINGS + fuzz_texts
    text_col = F.col("x")
    results = evaluate(
        spark,
        texts,
        "string",
        text_col,
        numerals.to_amount(text_col),
        numerals.to_truncated_integer(text_col, INT),
        numerals.to_whole_integer(text_col, LONG),
    )
    assert results == [
        (
            text,
            plain.amount(number),
            plain.to_bounded_int(number, 32),
            plain.to_exact_int(number, 64),
        )
        for text, number in zip(texts, map(plain.numeral, texts))
    ]


def test_to_amount_handles_extreme_exponents(spark):
    texts = ["1e999999999999", "1e-999999999999", "0e999999999999"]
    assert evaluate(spark, texts, "string", numerals.to_amount(F.col("x"))) == [
        (None,),
        (0,),
        (0,),
    ]


def test_parses_only_supported_date_formats(spark):
    results = evaluate(
        spark, DATE_STRINGS, "string", "x", dates.parse_date_text(F.col("x"))
    )
    assert results == [(text, plain.parse_date(text)) for text in DATE_STRINGS]


def test_iso_formatting_and_utc_round_trip_preserve_microseconds(spark):
    timestamps = [
        datetime(2023, 3, 12, 2, 30),
        datetime(1969, 1, 1, 0, 0, 10, 500),
        datetime.max,
    ]
    timestamp_col = F.col("x")
    round_trip_col = dates.to_utc_ntz(dates.from_utc_ntz(timestamp_col))
    results = evaluate(
        spark,
        timestamps,
        "timestamp_ntz",
        dates.format_iso_timestamp(timestamp_col),
        round_trip_col,
    )
    assert results == [(value.isoformat(), value) for value in timestamps]


def test_now_is_utc(spark):
    now = spark.range(1).select(dates.utc_now()).first()[0].replace(tzinfo=timezone.utc)
    assert abs((datetime.now(timezone.utc) - now).total_seconds()) < 60


def test_dollar_formatting_rounds_half_even_and_avoids_negative_zero(spark):
    amounts = [
        *map(Decimal, ["0.125", "0.135", "-1234.5", "-0.004", "300000.01"]),
        None,
    ]
    formatted_cols = money.format_dollars("x"), money.format_dollars_with_commas("x")
    assert evaluate(spark, amounts, "decimal(18,4)", *formatted_cols) == [
        ("$0.12", "$0.12"),
        ("$0.14", "$0.14"),
        ("$-1234.50", "$-1,234.50"),
        ("$0.00", "$0.00"),
        ("$300000.01", "$300,000.01"),
        (None, None),
    ]
