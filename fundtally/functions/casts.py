"""Strict parsing of cell text and JSON values. Malformed values become null and never fail a job.

Spark's own casts are too lenient: they accept '2024-7' and '2024-07-01 or so' as dates. Each value
must therefore fully match its pattern before it is cast, ignoring surrounding whitespace.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from fundtally.schemas import DATE, LONG, MONEY, TEXT

_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_INTEGER_PATTERN = r"([+-]?\d++)(?:\.0*+)?"
_EXPONENT_PATTERN = r"(?:[eE][+-]?\d{1,4})?"
# Keep the exponent of a zero out of the capture group, since Spark would treat a large one as an overflow.
_NUMBER_PATTERN = rf"([+-]?(?:0++\.?0*+|\.0++|(?:\d++\.?\d*+|\.\d++){_EXPONENT_PATTERN}(?![eE]))){_EXPONENT_PATTERN}"
_YEAR_PATTERN = r"(?:19|[2-9]\d)\d\d"
_ISO_DATE_PATTERN = rf"({_YEAR_PATTERN}-\d\d-\d\d)"
_US_DATE_PATTERN = rf"(\d\d?/\d\d?/{_YEAR_PATTERN})"

# Excel serial dates count days from 1899-12-30; the range covers the years 1900 to 9999.
_EXCEL_EPOCH = "1899-12-30"
_EXCEL_SERIAL_RANGE = (2, 2_958_465)


def _extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the pattern's capture group, or '' if the text does not fully match."""
    return F.regexp_extract(
        text, rf"\A{_PADDING_PATTERN}{pattern}{_PADDING_PATTERN}\z", 1
    )


def coerce_id(text: Column | str) -> Column:
    """Parse a 64-bit integer, such as '12', '12.0' or '1.2E1', without losing precision."""
    number_text = _extract_full_match(text, _NUMBER_PATTERN)
    number = number_text.try_cast("decimal(38,19)")
    is_integer = F.when(number == 0, ~number_text.rlike("[1-9]")).otherwise(
        number % 1 == 0
    )
    # Fast path: cast plain notation directly to long, which is much faster than going through a decimal.
    is_plain = ~F.rlike(text, F.lit(r"[eE]|(?<!\d)\."))
    return F.when(
        is_plain, _extract_full_match(text, _INTEGER_PATTERN).try_cast(LONG)
    ).when(is_integer, number.try_cast(LONG))


def parse_amount(text: Column | str) -> Column:
    """Parse a number in plain or scientific notation as a monetary amount, rounding half away from zero."""
    return _extract_full_match(text, _NUMBER_PATTERN).try_cast(MONEY)


def parse_date(text: Column | str) -> Column:
    """Parse M/d/yyyy, yyyy-MM-dd or an Excel serial date in the years 1900 to 9999."""
    year_first = F.regexp_replace(
        _extract_full_match(text, _US_DATE_PATTERN), "(.+)/(.+)/(.+)", "$3-$1-$2"
    )
    serial = (
        _extract_full_match(text, _NUMBER_PATTERN)
        .try_cast("decimal(38,29)")
        .cast("int")
    )
    return (
        F.when(F.contains(text, F.lit("/")), year_first.try_cast(DATE))
        .when(
            F.rlike(text, F.lit(r"\d-")),
            _extract_full_match(text, _ISO_DATE_PATTERN).try_cast(DATE),
        )
        .when(
            serial.between(*_EXCEL_SERIAL_RANGE),
            F.date_add(F.lit(_EXCEL_EPOCH).cast(DATE), serial),
        )
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as an id, amount or date according to `data_type`. Text columns are returned unchanged."""
    if data_type == TEXT:
        return text
    return {LONG: coerce_id, MONEY: parse_amount, DATE: parse_date}[data_type](text)
