"""String expressions: trimming, parsing, e-mail keys, file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.schemas import MISSING_YEAR

# The Unicode White_Space characters: tab to carriage return, space, next line, no-break
# space, ogham space mark, en quad to hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = "".join(
    chr(c) for c in (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                     0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
)
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.trim(col(c), F.lit(WHITE_SPACE))


def remove_space(c: str | Column) -> Column:
    """Remove every Unicode white-space character."""
    return F.translate(col(c), WHITE_SPACE, "")


def parse_long(c: str | Column) -> Column:
    """Trimmed integer text as a long; NULL for NULL, blank, non-integer or out-of-range text."""
    t = trim_space(c)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def email_key(c: str | Column = "email_address") -> Column:
    """The matching key of an e-mail: trimmed and lower-cased."""
    return F.lower(trim_space(c))


def normalize_year(c: str | Column = "YEAR") -> Column:
    """YEAR text as the integer year used for matching.

    The value is trimmed; NULL, blank or non-numeric text gives 9999, a decimal number is
    truncated toward zero ('2015.0' and '2015.7' give 2015). It goes through double
    because a direct integer cast of '2015.0' fails under ANSI mode.
    """
    t = trim_space(c)
    year = F.when(t.rlike(_DECIMAL), t.cast("double").try_cast("int"))
    return F.coalesce(year, F.lit(MISSING_YEAR))


def csv_field_bytes(c: str | Column) -> Column:
    """UTF-8 bytes of one CSV field: NULL is empty; a value holding a comma, quote, CR or LF
    is wrapped in quotes with inner quotes doubled."""
    v = F.coalesce(col(c), F.lit(""))
    quotes = F.length(v) - F.length(F.replace(v, F.lit('"'), F.lit("")))
    needs_quotes = F.length(F.translate(v, ',"\r\n', "")) < F.length(v)
    return F.octet_length(v) + F.when(needs_quotes, quotes + 2).otherwise(0)


def csv_line_bytes(columns) -> Column:
    """Bytes of a row written as a CSV line: fields, separating commas and the newline.

    The values joined by commas are measured once. Every quote in the line belongs to a
    field that gets wrapped, so each adds one byte for its doubling; each field holding a
    comma, quote, CR or LF adds two bytes for its wrapping quotes.
    """
    values = [F.coalesce(col(c), F.lit("")) for c in columns]
    joined = F.concat_ws(",", *values)
    quotes = F.length(joined) - F.length(F.replace(joined, F.lit('"'), F.lit("")))
    wrapped = None
    for v in values:
        w = v.rlike('[,"\r\n]').cast("int")
        wrapped = w if wrapped is None else wrapped + w
    return (F.octet_length(joined) + 1 + quotes + 2 * wrapped).cast("bigint")


def file_stem_before_dot(c: str | Column) -> Column:
    """Text before the first '.', as a name for derived files."""
    return F.substring_index(col(c), ".", 1)


def url_file_name(c: str | Column) -> Column:
    """Last path element of a URL once any '?' and what follows are removed."""
    return F.substring_index(F.substring_index(col(c), "?", 1), "/", -1)
