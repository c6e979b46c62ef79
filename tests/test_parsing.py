"""Reading dates, amounts, numbers and fields. The corrupted text is made up for the tests."""

import csv
import io
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from salesmart.functions.fields import count_fields, split_fields
from salesmart.functions.parsing import (
    MONTHS,
    amount,
    bare_cost,
    is_unparseable,
    long_date,
    whole_number,
)
from salesmart.operators import cleaning

MARCH_5 = date(2019, 3, 5)

VALID_INPUTS = {
    amount: {
        "$1,250,000": Decimal(1250000),
        "-$40.5": Decimal("-40.5"),
        " $ 12.30 ": Decimal("12.3"),
        "+.5": Decimal("0.5"),
        "7.": Decimal(7),
        "-0.00005": Decimal("-0.0001"),
        "0" * 60 + "1." + "4" * 60: Decimal("1.4444"),
        "99999999999999.99994": Decimal("99999999999999.9999"),
    },
    bare_cost: {
        "USD 1,200.50": Decimal("1200.5"),
        "-$40.5": Decimal("40.5"),
        "1.#IND": Decimal(1),
    },
    whole_number: {
        "007": 7,
        " -3 ": -3,
        "+4": 4,
        "-2147483648": -(2**31),
        "0" * 30 + "5": 5,
    },
    long_date: {
        "Tuesday, March 5, 2019": MARCH_5,
        "Friday, March 5, 2019": MARCH_5,
        "march 05, 2019": MARCH_5,
        "May, MARCH 5, 2019": MARCH_5,
        "February 29, 2020": date(2020, 2, 29),
        "October 10, 1582": date(1582, 10, 10),
        "January 1, 0001": date(1, 1, 1),
        "December 31, 9999": date(9999, 12, 31),
    },
}
INVALID_INPUTS = {
    amount: [
        "",
        "$",
        ".",
        "abc",
        "NaN",
        "1e3",
        "1 2",
        "- 5",
        "(5)",
        "5\n",
        "١",
        "99999999999999.99995",
    ],
    bare_cost: ["free", "1.2.3", "", "9" * 50],
    whole_number: ["", "2.5", "2.", "1,000", "\t1", "1\n", "2147483648", "--1"],
    long_date: [
        "February 30, 2019",
        "February 29, 1900",
        "2019-03-05",
        "Sep 9, 2019",
        "March 5, 19",
        "March 005, 2019",
        "March 5, 2019 ",
        "a, b, March 5, 2019",
        "March 5, 0000",
    ],
}


def read(frame, parser, texts):
    df = frame("text string", *((text,) for text in texts)).repartition(1)
    return dict(df.select("text", parser("text")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parser", VALID_INPUTS)
def test_parses_valid_inputs_and_returns_null_for_invalid(
    frame, configure, parser, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = VALID_INPUTS[parser] | dict.fromkeys([*INVALID_INPUTS[parser], None])
    assert read(frame, parser, expected) == expected


@pytest.mark.parametrize("policy", ["LEGACY", "EXCEPTION"])
def test_date_parsing_is_independent_of_session_config(frame, configure, policy):
    configure(
        {
            "spark.sql.legacy.timeParserPolicy": policy,
            "spark.sql.session.timeZone": "Pacific/Apia",
        }
    )
    expected = VALID_INPUTS[long_date] | dict.fromkeys(INVALID_INPUTS[long_date])
    expected["December 30, 2011"] = date(2011, 12, 30)
    assert read(frame, long_date, expected) == expected


def test_parses_every_day_of_every_month_case_insensitively(frame):
    def date_or_none(*parts):
        try:
            return date(*parts)
        except ValueError:
            return None

    expected = {
        f"{spelling} {day}, {year}": date_or_none(year, month, day)
        for month, name in enumerate(MONTHS, start=1)
        for spelling in (
            name,
            name.upper(),
            name.swapcase(),
            name[:2] + name[2:].upper(),
        )
        for day in range(33)
        for year in (1900, 2000)
    }
    assert read(frame, long_date, expected) == expected


@given(st.lists(st.text("0123456789" * 3 + "$,.-+ e", max_size=18), min_size=200))
def test_amount_parsing_matches_python_decimal(frame, texts):
    def expected_amount(text):
        cleaned = re.sub("[$,]", "", text).strip(" ")
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", cleaned):
            return None
        value = Decimal(cleaned).quantize(
            Decimal("0.0001"), ROUND_HALF_UP, Context(prec=40)
        )
        return value if abs(value) < 10**14 else None

    assert read(frame, amount, texts) == {text: expected_amount(text) for text in texts}


@pytest.mark.parametrize("parser", VALID_INPUTS)
def test_is_unparseable_flags_non_null_inputs_that_parse_to_null(frame, parser):
    prefixes = ("", "-", "$", "-$", "$-")
    suffixes = ("", ".", ",", ".99999", "..", ".5,")
    texts = [
        prefix + "9" * size + suffix
        for prefix in prefixes
        for size in range(16)
        for suffix in suffixes
    ]
    texts += [f"{name} {day}, 2019" for name in MONTHS for day in range(33)]
    texts += [*VALID_INPUTS[parser], *INVALID_INPUTS[parser]]
    expected = {
        text: value is None for text, value in read(frame, parser, texts).items()
    }
    actual = read(frame, lambda text: is_unparseable(text, parser), [*texts, None])
    assert actual == expected | {None: False}


@pytest.mark.parametrize("delimiter", ["\t", ",", "|", "^", "-", "\\", "é"])
@given(
    st.lists(
        st.lists(st.text('ab "\t,|\\é', max_size=4), min_size=2, max_size=5),
        min_size=50,
    )
)
def test_splits_and_counts_quoted_fields(frame, delimiter, records):
    def to_csv_line(record, quoting):
        buffer = io.StringIO()
        csv.writer(
            buffer, delimiter=delimiter, quoting=quoting, lineterminator=""
        ).writerow(record)
        return buffer.getvalue()

    quote_modes = (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    lines_df = frame(
        "line string",
        *((to_csv_line(r, mode),) for mode in quote_modes for r in records),
    )
    actual = lines_df.select(
        split_fields("line", delimiter), count_fields("line", delimiter)
    ).collect()
    assert actual == [(record, len(record)) for record in records] * len(quote_modes)


def test_split_fields_handles_unescaped_quotes_and_long_fields(frame):
    expected = {
        '27.5",x': ['27.5"', "x"],
        'a "b,c" d': ['a "b', 'c" d'],
        '"open,x': ['"open', "x"],
        '"",': ["", ""],
        '"","a",""': ["", "a", ""],
        '"' + 'x"",' * 50_000 + '",y': ['x",' * 50_000, "y"],
    }
    assert read(frame, lambda text: split_fields(text, ","), expected) == expected


@pytest.mark.parametrize("delimiter", ["", '"', "::"])
def test_rejects_invalid_delimiters(spark, delimiter):
    with pytest.raises(ValueError):
        split_fields("line", delimiter)


def test_strict_cast_reports_invalid_value_and_allows_nulls(frame):
    valid_df = frame("`Unit Price` string", ("$5",), (None,))
    assert cleaning.clean_currency(valid_df, "Unit Price", strict=True).collect() == [
        (5,),
        (None,),
    ]
    with pytest.raises(PySparkException, match="Unreadable value in n: 2.5x"):
        invalid_df = frame("n string", ("2.5x",))
        cleaning.retype_columns(invalid_df, {"n": "double"}, strict=True).collect()


def test_normalize_missing_requires_exact_token_match(frame):
    df = frame(
        "`a.b` string, c string, n int",
        ("NA", "", 1),
        ("na", " NA", 2),
        (None, "NAN", 3),
    )
    cleaned_df = cleaning.normalize_missing(df, count_as="nulled")
    assert cleaned_df.collect() == [
        (None, None, 1, 2),
        ("na", " NA", 2, 0),
        (None, "NAN", 3, 0),
    ]
    assert cleaning.normalize_missing(df, missing_as="NaN").first() == ("NaN", "NaN", 1)


def test_add_missing_columns_preserves_existing_columns(frame):
    df = cleaning.add_missing_columns(
        frame("A int", (1,)), {"a": "string", "b": "double"}
    )
    assert df.dtypes == [("A", "int"), ("b", "double")]
    assert cleaning.fill_defaults(df, {"A": 0, "b": 0}).collect() == [(1, 0.0)]


def test_conform_columns_matches_by_header_then_by_position(frame):
    headers = {"key": "Key", "name": "Full Name", "city": "City"}
    reordered_df = frame(
        "City string, `No.` string, `full name` string, Note string",
        ("c", "k", "n", "x"),
    )
    conformed_df = cleaning.conform_columns(reordered_df, headers)
    assert conformed_df.first().asDict() == {
        "key": "k",
        "name": "n",
        "city": "c",
        "Note": "x",
    }
    key_only_df = frame("Key string", ("k",))
    assert cleaning.conform_columns(key_only_df, headers).first() == ("k", None, None)
