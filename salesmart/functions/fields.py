"""Column expressions for splitting a line of delimited text into fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

from salesmart.functions.columns import column

# Matches the content of a quoted field. Possessive quantifiers prevent backtracking and stack
# overflows on very long fields.
_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD_PATTERN = f'"{_QUOTED_CONTENT_PATTERN}"'


def _escape_delimiter(delimiter: str) -> str:
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(
            f"A delimiter is one character, not a quote or line break: {delimiter!r}"
        )
    return "\\" + delimiter if delimiter in "\\^$.|?*+()[]{}" else delimiter


def _extract_field_matches(line: Column, delimiter: str, field: str) -> Column:
    terminated_line = concat(line, lit(delimiter))
    return regexp_extract_all(
        terminated_line, lit(field + _escape_delimiter(delimiter)), 1
    )


def _split_raw_fields(line: Column, delimiter: str) -> Column:
    """Split a line into fields without removing their quotes."""
    return _extract_field_matches(
        line,
        delimiter,
        f"({_QUOTED_FIELD_PATTERN}|[^{_escape_delimiter(delimiter)}]*+)",
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(field)


def _remove_quotes(line: Column) -> Column:
    return replace(line, lit('"'))


def _is_simply_quoted(line: Column, delimiter: str) -> Column:
    """Check for the common case: all fields are quoted and none contains a quote or delimiter."""
    quote = lit('"')
    requoted = replace(_remove_quotes(line), lit(delimiter), lit(f'"{delimiter}"'))
    return line.startswith(quote) & (line == concat(quote, requoted, quote))


def split_fields(line: Column | str, delimiter: str) -> Column:
    """Split a line into a variable-length array of fields.

    A field that starts with a quote extends to its closing quote; within it, delimiters are literal
    and a doubled quote is an escaped quote. Other quotes and all backslashes are literal. Each line
    uses the cheapest applicable strategy; only lines with a doubled quote are unquoted per field.
    """
    line = column(line)
    sep = _escape_delimiter(delimiter)
    # Capture a field without its quotes. Skip the opening quote only if a closing one ends the field.
    field_pattern = f'(?:"(?={_QUOTED_CONTENT_PATTERN}"{sep}))?((?<="){_QUOTED_CONTENT_PATTERN}|[^{sep}]*+)"?'
    return (
        when(~line.contains('"'), split(line, sep))
        .when(_is_simply_quoted(line, delimiter), split(_remove_quotes(line), sep))
        .when(
            ~line.contains('""'), _extract_field_matches(line, delimiter, field_pattern)
        )
        .otherwise(transform(_split_raw_fields(line, delimiter), _unquote))
    )


def count_fields(line: Column | str, delimiter: str) -> Column:
    """Return the size of ``split_fields``, counting delimiters when none can be inside a field."""
    line = column(line)
    removed_bytes = octet_length(line) - octet_length(replace(line, lit(delimiter)))
    delimiter_count = (removed_bytes / len(delimiter.encode())).cast("int")
    use_fast_path = ~line.contains('"') | _is_simply_quoted(line, delimiter)
    return when(use_fast_path, delimiter_count + 1).otherwise(
        size(_split_raw_fields(line, delimiter))
    )


def has_unclosed_quote(line: Column | str, delimiter: str) -> Column:
    """Check whether the line's last field starts with a quote that is never closed."""
    sep = _escape_delimiter(delimiter)
    complete_fields_pattern = f'(?:(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^{sep}]*+{sep})*+'
    return column(line).rlike(
        rf'\A{complete_fields_pattern}"{_QUOTED_CONTENT_PATTERN}\z'
    )
