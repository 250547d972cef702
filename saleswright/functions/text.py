"""Text cleaning: Unicode-aware trimming and single-character upper-casing."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (general category Zs): space, no-break
# space, ogham space mark, en quad through hair space, narrow no-break
# space, medium mathematical space and ideographic space. Tabs and line
# breaks are not space separators.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u202f\u205f\u3000"
)


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing Unicode space separators."""
    return F.trim(col, F.lit(SPACE_SEPARATORS))


def _multi_char_upper_table() -> tuple[str, str]:
    """Characters whose full upper case is longer than one character.

    Spark's ``upper`` applies the full Unicode mapping, which turns these
    into several characters ('ß' into 'SS'). The warehouse keeps one
    character per character: each maps to its single-character upper case
    ('ß' to 'ẞ', 'ᾳ' to 'ᾼ') or, when there is none, stays as it is.
    The table is derived from the Unicode database, not written by hand.
    """
    sources, targets = [], []
    for code in range(sys.maxunicode + 1):
        if 0xD800 <= code <= 0xDFFF:
            continue
        char = chr(code)
        if len(char.upper()) <= 1:
            continue
        if char == "ß":
            target = "ẞ"
        else:
            title = char.title()
            target = title if len(title) == 1 else char
        sources.append(char)
        targets.append(target)
    return "".join(sources), "".join(targets)


def _as_ranges(chars: str) -> str:
    """A regular-expression class body with runs of code points as ranges."""
    codes = sorted(ord(c) for c in chars)
    parts, start = [], codes[0]
    for prev, code in zip(codes, codes[1:] + [None]):
        if code != prev + 1:
            parts.append(chr(start) if start == prev else f"{chr(start)}-{chr(prev)}")
            start = code
    return "".join(parts)


_SPECIAL_SOURCES, _SPECIAL_TARGETS = _multi_char_upper_table()
_SPECIAL_BODY = _as_ranges(_SPECIAL_SOURCES)
_SPECIAL_CLASS = "[" + _SPECIAL_BODY + "]"
_RUNS = _SPECIAL_CLASS + "|[^" + _SPECIAL_BODY + "]+"
def has_special(col: Column) -> Column:
    """True when the value holds a character whose full upper case is longer.

    Every such character is outside ASCII, and a value whose character
    count equals its byte count is pure ASCII, so almost every value is
    ruled out without a regular expression.
    """
    non_ascii = F.length(col) != F.octet_length(col)
    return F.coalesce(non_ascii & col.rlike(_SPECIAL_CLASS), F.lit(False))


def upper_special(col: Column) -> Column:
    """Single-character upper case of a value known to hold a special character.

    The value is split into runs; special characters are mapped by the
    table above and the other runs are upper-cased.
    """
    runs = F.regexp_extract_all(col, F.lit(_RUNS), 0)
    fixed = F.transform(
        runs,
        lambda run: F.when(
            run.rlike("^" + _SPECIAL_CLASS + "$"),
            F.translate(run, _SPECIAL_SOURCES, _SPECIAL_TARGETS),
        ).otherwise(F.upper(run)),
    )
    return F.array_join(fixed, "")


def upper_common(col: Column) -> Column:
    """Spark's ``upper``, right for every value without a special character."""
    return F.upper(col)


def upper_single(col: Column) -> Column:
    """Upper-case each character to exactly one character.

    Values without a special character take Spark's ``upper`` directly;
    the branch is lazy, so ordinary rows never pay for the split.
    """
    return F.when(has_special(col), upper_special(col)).otherwise(upper_common(col))


def clean_code(col: Column) -> Column:
    """Invoice numbers and stock codes: trimmed, then upper-cased.

    NULL stays NULL and an empty result stays empty, so the validation
    rules can tell a missing value from a blank one.
    """
    return upper_single(trim_spaces(col))


def clean_description(col: Column) -> Column:
    """Descriptions: trimmed and upper-cased; nothing left becomes NULL."""
    return F.nullif(upper_single(trim_spaces(col)), F.lit(""))


def clean_country(col: Column) -> Column:
    """Countries: trimmed with case kept; NULL or blank becomes 'Unknown'."""
    return F.coalesce(F.nullif(trim_spaces(col), F.lit("")), F.lit("Unknown"))


def standardize_columns() -> dict[str, Column]:
    """The four cleaned text columns over the eight raw source columns."""
    return {
        "invoice_no": clean_code(F.col("InvoiceNo")),
        "stock_code": clean_code(F.col("StockCode")),
        "description": clean_description(F.col("Description")),
        "country": clean_country(F.col("Country")),
    }
