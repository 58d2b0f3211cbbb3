"""Normalization of manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Flag values treated as false after trimming and lowercasing.
FALSE_SPELLINGS = ("false", "0", "0.0", "no", "n")


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's own trim would leave tabs and no-break spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for name comparison. Nulls are preserved."""
    return F.lower(strip(text))


def normalize_group_name(text: Column | str) -> Column:
    """Normalize a name for use as a grouping key, mapping null to ''."""
    return F.coalesce(normalize_text(text), F.lit(""))


def simplify_name(text: Column | str) -> Column:
    """Lowercase a name and remove non-alphanumeric characters. Accented letters are preserved."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "")


def null_if_in(text: Column, placeholders: tuple[str, ...] = ("",)) -> Column:
    """Replace missing-value placeholders with null."""
    return F.when(~text.isin(*placeholders), text)


def is_false_like(flag: Column | str) -> Column:
    """Return whether a flag is explicitly false. Null and unrecognized values do not count."""
    return F.coalesce(normalize_text(flag).isin(*FALSE_SPELLINGS), F.lit(False))
