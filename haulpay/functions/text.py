"""Column expressions for parsing names, numbers and remarks from manually entered cells."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F. Excludes zero-width characters.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PADDED_DECIMAL_PATTERN = rf"\A{WHITE_SPACE}*+({_DECIMAL_PATTERN}){WHITE_SPACE}*+\z"


def normalize_name(name: Column) -> Column:
    """Trim a name and collapse each run of whitespace to a single space. Nulls are preserved."""
    return F.trim(F.regexp_replace(name, f"{WHITE_SPACE}+", " "))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null so that aggregates ignore them."""
    return F.nullif(text, F.lit(""))


def finite_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional surrounding whitespace; otherwise return null.

    A plain cast would also accept ``12d``, ``NaN`` and ``inf``.
    """
    value = F.regexp_extract(text, _PADDED_DECIMAL_PATTERN, 1).try_cast("double")
    # Modulo infinity leaves finite values unchanged but yields NaN for an overflow such as 1e999.
    # Unlike a comparison, it does not make Spark parse the text a second time.
    return F.nanvl(value % float("inf"), F.lit(None))


def _parse_grouped_decimal(text: Column) -> Column:
    return finite_decimal(F.replace(text, F.lit(","), F.lit("")))


def read_measure(cell: Column) -> Column:
    """Parse a measure, ignoring commas. Blank or invalid text becomes 0, and nulls are preserved.

    Null means the column was missing from the table, which is paid differently from a blank cell.
    """
    return F.coalesce(_parse_grouped_decimal(cell), F.when(cell.isNotNull(), 0.0))


def is_unreadable_measure(cell: Column) -> Column:
    """Check whether a cell holds non-blank, invalid text that ``read_measure`` defaults to 0."""
    return cell.rlike(f"[^,{WHITE_SPACE}]") & _parse_grouped_decimal(cell).isNull()


def contains_any(text: Column, terms: Sequence[str]) -> Column:
    """Check whether the text contains any term as a literal substring, ignoring ASCII case."""
    if not terms:
        return F.lit(False)
    return F.coalesce(
        text.rlike("(?i)" + "|".join(map(re.escape, terms))), F.lit(False)
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so that the string length is preserved."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def loose_vehicle_no(vehicle_no: Column) -> Column:
    """Normalize a fleet number: remove whitespace and leading zeros and uppercase ASCII letters."""
    compact = F.regexp_replace(vehicle_no, WHITE_SPACE, "")
    upper = F.translate(compact, string.ascii_lowercase, string.ascii_uppercase)
    return F.regexp_replace(upper, "^0+", "")
