"""Edge-case tests for casts, text normalization and quarter-end calculations."""

import random
import sys
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings, strategies

from fundtally.functions.casts import coerce_id, parse_amount, parse_date
from fundtally.functions.text import is_false_like, normalize_text, simplify_name, strip
from fundtally.quarters import next_quarter_end, previous_quarter_end, quarter_ends
from tests import plain_readers as plain

ID_CASES = {
    "12": 12,
    "12.0": 12,
    "\xa0 12\t": 12,
    "-7": -7,
    "1.2E1": 12,
    "9007199254740993": 2**53 + 1,
    "9.223372036854775807e18": 2**63 - 1,
    **dict.fromkeys(
        [
            "9223372036854775808",
            "12.5",
            "1.25e1",
            "12.0000000000000000000001",
            "1 2",
            "TBD",
            "",
            None,
        ]
    ),
}
AMOUNT_CASES = {
    "0.00005": Decimal("0.0001"),
    "-0.00005": Decimal("-0.0001"),
    "0.000049999": 0,
    " 1e3\n": 1000,
    "+.5": Decimal("0.5"),
    "9999999999999999.99994": Decimal("9999999999999999.9999"),
    **dict.fromkeys(
        [
            "9999999999999999.99995",
            "1e400",
            "$5,000",
            "5,000",
            "NaN",
            "Infinity",
            "1d",
            "٣",
            "",
            None,
        ]
    ),
}
DATE_CASES = {
    "45838": date(2025, 6, 30),
    "45838.999": date(2025, 6, 30),
    "4.5838E4": date(2025, 6, 30),
    "2": date(1900, 1, 1),
    "2958465": date(9999, 12, 31),
    " 2024-02-29": date(2024, 2, 29),
    "6/3/2025": date(2025, 6, 3),
    "06/03/2025": date(2025, 6, 3),
    **dict.fromkeys(
        [
            "1",
            "-5",
            "2958466",
            "1e30",
            "2/30/2024",
            "13/1/2024",
            "6/3/25",
            "1899-12-31",
            "2025-6-3",
        ]
    ),
    **dict.fromkeys(["2025-06", "2025-06-30 or so", "", None]),
}
FLAG_CASES = {
    **dict.fromkeys(["False", "0", "0.0", " No ", "n", "\xa0FALSE\n"], True),
    **dict.fromkeys([None, "", "f", "0.00", "tbd", "True"], False),
}


def apply_column_function(spark, function, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", function("text")).collect())


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (coerce_id, ID_CASES),
        (parse_amount, AMOUNT_CASES),
        (parse_date, DATE_CASES),
        (is_false_like, FLAG_CASES),
        (normalize_text, {" ÉMILE  Fund\t": "émile  fund", "": "", None: None}),
        (simplify_name, {"Émile & Co. II, L.P.": "émilecoiilp", "- ": "", None: None}),
    ],
    ids=lambda case: getattr(case, "__name__", ""),
)
def test_known_values(spark, function, expected):
    assert apply_column_function(spark, function, expected) == expected


@pytest.mark.parametrize(
    ("function", "reader"), [(coerce_id, plain.as_id), (parse_amount, plain.as_amount)]
)
def test_numeric_casts_match_python_reference_on_random_strings(
    spark, function, reader
):
    rng = random.Random(0)
    texts = {
        "".join(rng.choices("0001599..e-+ ", k=rng.randint(1, 6))) for _ in range(5_000)
    }
    assert apply_column_function(spark, function, texts) == {
        text: reader(text) for text in texts
    }


def test_strip_trims_all_unicode_whitespace_and_preserves_other_characters(spark):
    separators = set("\x1c\x1d\x1e\x1f")
    whitespace = {
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    } - separators
    preserved = {*separators, "\N{ZERO WIDTH SPACE}"}
    expected = {f"{ws}a{ws}b{ws}": f"a{ws}b" for ws in whitespace} | {
        f"{c}a": f"{c}a" for c in preserved
    }
    assert apply_column_function(spark, strip, expected) == expected


@settings(database=None)
@given(strategies.dates(date(1900, 1, 1), date(2200, 1, 1)))
def test_date_falls_between_consecutive_quarter_ends(day):
    previous_end = previous_quarter_end(day)
    next_end = next_quarter_end(day - timedelta(1))
    assert previous_end < day <= next_end
    assert (next_end - previous_end).days in (90, 91, 92)
    assert f"{next_end:%m-%d}" in ("03-31", "06-30", "09-30", "12-31")
    assert quarter_ends(previous_end, next_end) == [previous_end, next_end]
