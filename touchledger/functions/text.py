"""Parse typed values from untrusted CSV strings. Invalid input returns null instead of raising."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    translate,
    trim,
    when,
)

from touchledger.schemas import MONEY

# Strings treated as null in CSV files. Matching is exact: case-sensitive and without trimming.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Strings parsed as true in a flag column, after trimming and lowercasing.
TRUE_VALUES = ("true", "yes", "y")

NUMBER_LIMIT = 10**15

_NUMBER_PATTERN = r"^ *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"
_CURRENCY_PATTERN = r"^ *-?\$?([0-9]++|[0-9]{1,3}(?:,[0-9]{3})++)(\.[0-9]++)? *\z"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_FORMAT_TOKEN_PATTERN = "yyyy|MM|dd|HH|mm|ss"
_OUTER_WHITESPACE_PATTERN = (
    r"^\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
)
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'


def is_missing_marker(text: Column) -> Column:
    """Return whether the string is a missing-value marker, or null for null input."""
    return text.isin(*MISSING_MARKERS)


def field(column_name: str) -> Column:
    """Return the named column with missing-value markers replaced by null."""
    text = col(column_name)
    return when(~is_missing_marker(text), text)


def is_unparseable(column_name: str, parser: Callable[[Column], Column]) -> Column:
    """Return whether the column has a non-missing value that ``parser`` cannot parse."""
    return field(column_name).isNotNull() & parser(col(column_name)).isNull()


def normalise_text(text: Column) -> Column:
    """Lowercase a string and trim Unicode whitespace, including tabs and non-breaking spaces."""
    return lower(regexp_replace(text, _OUTER_WHITESPACE_PATTERN, ""))


def read_number(text: Column) -> Column:
    """Parse a decimal number with an absolute value below 10^15 as a double.

    Accepts a sign, decimal point, exponent and surrounding spaces. Rejects thousands separators,
    currency symbols and Java type suffixes (``1d``).
    """
    value = text.try_cast("double")
    # Values a few cents below the limit round up to it as doubles, so compare them as decimals.
    is_below_limit = F.abs(trim(text).try_cast("decimal(38,22)")) < NUMBER_LIMIT
    in_range = (F.abs(value) < NUMBER_LIMIT) | (
        (F.abs(value) == NUMBER_LIMIT) & is_below_limit
    )
    return when(text.rlike(_NUMBER_PATTERN) & in_range, value)


def read_money(text: Column) -> Column:
    """Parse any input ``read_number`` accepts as a decimal, rounded to cents, half away from zero."""
    magnitude = F.abs(read_number(text))
    # Tiny values skip the decimal cast, which would hang on an exponent like e-999999999.
    return when(magnitude < 0.001, lit(0).cast(MONEY)).when(
        magnitude.isNotNull(), trim(text).try_cast(MONEY)
    )


def read_currency(text: Column) -> Column:
    """Parse a currency string such as ``-$1,204.50``, rounded to cents."""
    return when(text.rlike(_CURRENCY_PATTERN), read_money(translate(text, "$,", "")))


def read_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, falling back to ``formats``."""
    iso_date = when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))
    return (
        coalesce(iso_date, parse_timestamp_with_formats(text, formats).cast("date"))
        if formats
        else iso_date
    )


def read_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss[.ffffff]`` timestamp, falling back to ``formats``."""
    iso_ts = when(
        text.rlike(_DATE_PATTERN + _TIME_PATTERN + r"\z"),
        text.try_cast("timestamp_ntz"),
    )
    return (
        coalesce(iso_ts, parse_timestamp_with_formats(text, formats))
        if formats
        else iso_ts
    )


def parse_timestamp_with_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse a timestamp with the first format that succeeds. Date-only formats yield midnight.

    A format must contain ``yyyy``, ``MM`` and ``dd``; ``HH``, ``mm`` and ``ss`` are optional. Each
    token matches exactly one ASCII digit per letter. All other characters match literally.
    """
    candidates = [_parse_with_format(text, fmt) for fmt in formats]
    return coalesce(*candidates, lit(None).cast("timestamp_ntz"))


def _parse_with_format(text: Column, fmt: str) -> Column:
    """Convert to ISO format and parse. Spark's own parser is too lenient on widths and digits."""
    tokens = re.findall(_FORMAT_TOKEN_PATTERN, fmt)
    if not {"yyyy", "MM", "dd"} <= set(tokens) or len(set(tokens)) < len(tokens):
        raise ValueError(
            f"the format {fmt} must hold yyyy, MM and dd, and no part twice"
        )
    format_regex = re.sub(
        _FORMAT_TOKEN_PATTERN,
        lambda match: f"([0-9]{{{len(match[0])}}})",
        re.escape(fmt),
    )
    group_refs = {token: f"${index}" for index, token in enumerate(tokens, 1)}
    replacement = re.sub(
        _FORMAT_TOKEN_PATTERN,
        lambda match: group_refs.get(match[0], "00"),
        "yyyy-MM-dd HH:mm:ss",
    )
    pattern = rf"^{format_regex}\z"
    return when(
        text.rlike(pattern), read_timestamp(regexp_replace(text, pattern, replacement))
    )


def read_flag(text: Column) -> Column:
    """Return true for ``TRUE_VALUES`` or a number equal to 1, and false for null or anything else."""
    normalised = normalise_text(text)
    return coalesce(
        normalised.isin(*TRUE_VALUES) | (read_number(normalised) == 1), lit(False)
    )


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        line, lit(rf"((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)(?:,|\z)"), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquoted(text: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    pattern = f"(?s)^{_QUOTED_FIELD_PATTERN}(.*)"
    unescaped = replace(regexp_extract(text, pattern, 1), lit('""'), lit('"'))
    value = concat(unescaped, regexp_extract(text, pattern, 2))
    return when(text.startswith('"'), value).otherwise(text)
