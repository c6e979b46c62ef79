"""Parsers for the string formats found in landing tables.

Each parser returns null for malformed input, whether or not the session runs in ANSI mode.
Every cast is guarded by a regex, because Spark's casts accept more than these formats allow
(exponents, tabs, non-ASCII digits) and because a failed cast is far slower than a failed match.
"""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    find_in_set,
    lit,
    make_date,
    raise_error,
    regexp_replace,
    replace,
    substring,
    substring_index,
    when,
)

from salesmart.functions.columns import column, to_money

Parser = Callable[[Column | str], Column]

# Missing-value markers written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_AMOUNT_PATTERN = r"\A[ $,.+-]*[0-9][0-9 $,.]*\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DATE_PREFIX_PATTERN = rf"\A(?:[A-Za-z]++, )?(?i:{'|'.join(MONTHS)}) "
_DATE_SUFFIX_PATTERN = r", (?!0000)[0-9]{4}\z"
_LONG_DATE_PATTERN = f"{_DATE_PREFIX_PATTERN}[0-9][0-9]?{_DATE_SUFFIX_PATTERN}"
# Three-letter month abbreviations in every case combination, in groups of twelve, title case first.
# Looking up a name in this list is faster than normalizing its case.
_SHORT_MONTHS = ",".join(
    "".join(case_fn(letter) for case_fn, letter in zip(case_fns, name))
    for case_fns in product((str, str.swapcase), repeat=3)
    for name in MONTHS
)


def amount(text: Column | str) -> Column:
    """Parse ``$1,234.50`` or ``-$40.5`` to four decimal places. The magnitude must be below 10^14."""
    text = column(text)
    numeric_text = replace(replace(text, lit("$")), lit(","))
    return when(
        text.rlike(_AMOUNT_PATTERN), to_money(numeric_text.try_cast("decimal(18,4)"))
    )


def bare_cost(text: Column | str) -> Column:
    """Parse only the digits and dots of ``USD 1,200.50`` as an amount. A minus sign is dropped."""
    return amount(regexp_replace(column(text), "[^0-9.]", ""))


def whole_number(text: Column | str) -> Column:
    """Parse ``007`` or `` -3`` as a 32-bit integer."""
    text = column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def long_date(text: Column | str) -> Column:
    """Read ``Tuesday, March 5, 2019``. The day name is optional and never checked.

    It is built from its parts because ``to_date`` depends on the time zone and the parser policy.
    """
    text = column(text)
    month_day_year, day_year, year = (
        substring_index(text, " ", -num_words) for num_words in (3, 2, 1)
    )
    month = (
        find_in_set(substring(month_day_year, 1, 3), lit(_SHORT_MONTHS)) - 1
    ) % 12 + 1
    day = substring_index(day_year, ",", 1).try_cast("int")
    # Days 1-28 are valid in every month. Other days are validated by a cast, which may return null.
    unchecked_date = make_date(year.try_cast("int"), month, day)
    checked_date = concat_ws(
        "-", year, month.cast("string"), day.cast("string")
    ).try_cast("date")
    return when(
        text.rlike(_LONG_DATE_PATTERN),
        when(day.between(1, 28), unchecked_date).otherwise(checked_date),
    )


def is_missing(text: Column | str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return true where the text exactly matches one of the tokens, and false for null."""
    return coalesce(column(text).isin(*tokens), lit(False))


# For each parser, a pattern matching common values that are guaranteed to parse.
_FAST_PATH_PATTERNS = {
    amount: r"\A-?\$?[0-9][0-9,]{0,12}+(?:\.[0-9]*+)?\z",
    whole_number: r"\A-?[0-9]{1,9}+\z",
    long_date: f"{_DATE_PREFIX_PATTERN}(?:1[0-9]|2[0-8]|[1-9]){_DATE_SUFFIX_PATTERN}",
}


def is_unparseable(text: Column | str, parser: Parser) -> Column:
    """Return true where non-null text fails to parse. Fast-path matches skip the parser."""
    needs_parsing = column(text).isNotNull()
    if parser in _FAST_PATH_PATTERNS:
        needs_parsing &= ~column(text).rlike(_FAST_PATH_PATTERNS[parser])
    return needs_parsing & parser(text).isNull()


def parse_or_fail(col_name: str, parser: Parser) -> Column:
    """Parse a column, failing the job on the first unparseable value."""
    message = concat(lit(f"Unreadable value in {col_name}: "), column(col_name))
    return coalesce(
        parser(col_name), when(column(col_name).isNotNull(), raise_error(message))
    )
