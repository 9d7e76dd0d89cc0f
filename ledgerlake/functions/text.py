"""Text cleaning for codes, descriptions and countries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: ASCII white space and the
# information separators 0x1C-0x1F, NEL, no-break space, the Unicode space
# separators U+1680, U+2000-U+200A, U+202F, U+205F, U+3000, and the line and
# paragraph separators U+2028, U+2029. Stripping exactly this set matches
# str.strip(), which the cleaning rules are defined by.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)

# Text a null stock code becomes, so the line still joins to its product.
NULL_CODE = "NONE"


def strip_whitespace(col: Column) -> Column:
    """Remove white space, tabs and no-break spaces included, from both ends."""
    return F.btrim(col, F.lit(WHITESPACE))


def clean_text(col: Column) -> Column:
    """Upper-case with full Unicode mapping (ß gives SS) and strip both ends; inner spaces stay."""
    return strip_whitespace(F.upper(col.cast("string")))


def clean_stock_code(col: Column, null_text: str = NULL_CODE) -> Column:
    """Cleaned product code; a null code becomes `null_text`."""
    return F.coalesce(clean_text(col), F.lit(null_text))


def clean_description(col: Column, null_text: str | None = None) -> Column:
    """Cleaned description: blank text becomes '', null stays null unless `null_text` is given."""
    cleaned = clean_text(col)
    return cleaned if null_text is None else F.coalesce(cleaned, F.lit(null_text))


def fold_country(col: Column) -> Column:
    """Country name with case and surrounding white space folded away."""
    return F.upper(strip_whitespace(col))


def has_text(col: Column) -> Column:
    """True for a non-null, non-empty string."""
    return F.coalesce(col != F.lit(""), F.lit(False))
