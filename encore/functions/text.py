"""Text cleaning applied when catalogue text is staged.

The warehouse profile loads song text with three switches: empty text as NULL,
whitespace-only text as NULL, and over-long text cut to the column width
instead of failing the load. Widths are in UTF-8 bytes, not characters.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of an unsized text column, in UTF-8 bytes.
TEXT_WIDTH_BYTES = 256

# Whitespace-only text: space, tab, line feed, vertical tab, form feed, carriage return.
_BLANK = r"\A[ \t\n\x0B\f\r]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_as_null(c: str | Column) -> Column:
    """The empty string becomes NULL; everything else is kept as it is."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def blank_as_null(c: str | Column) -> Column:
    """Whitespace-only text becomes NULL; other text is kept untrimmed.

    The empty string is not whitespace-only and stays empty.
    """
    c = _col(c)
    return F.when(c.rlike(_BLANK), F.lit(None).cast("string")).otherwise(c)


def utf8_bytes(c: str | Column) -> Column:
    """Length of the text's UTF-8 encoding in bytes."""
    return F.octet_length(_col(c))


def truncate_utf8(c: str | Column, width: int = TEXT_WIDTH_BYTES) -> Column:
    """Cut text to its longest prefix of whole code points within ``width`` bytes.

    Only values over the width change. The byte after the cut tells whether the
    cut splits a character: UTF-8 continuation bytes are 0x80-0xBF, so the cut
    backs off to the start of that character (at most three bytes).
    """
    c = _col(c)
    raw = F.encode(c, "UTF-8")

    def continuation(pos: int) -> Column:
        byte = F.hex(F.substring(raw, pos, 1))
        return (byte >= F.lit("80")) & (byte <= F.lit("BF"))

    keep = (
        F.when(~continuation(width + 1), F.lit(width))
        .when(~continuation(width), F.lit(width - 1))
        .when(~continuation(width - 1), F.lit(width - 2))
        .otherwise(F.lit(width - 3))
    )
    cut = F.decode(F.substring(raw, F.lit(1), keep), "UTF-8")
    return F.when(utf8_bytes(c) > width, cut).otherwise(c)


def any_over_width(cols: Iterable[str | Column], width: int = TEXT_WIDTH_BYTES) -> Column:
    """True when any of the text columns is longer than ``width`` UTF-8 bytes."""
    checks = [F.coalesce(utf8_bytes(c) > width, F.lit(False)) for c in cols]
    return reduce(lambda a, b: a | b, checks, F.lit(False))


def clean_catalogue_text(c: str | Column, width: int = TEXT_WIDTH_BYTES) -> Column:
    """The warehouse staging of one text column: blanks to NULL, then cut to width."""
    return truncate_utf8(blank_as_null(empty_as_null(c)), width)


def folder_text(c: str | Column) -> Column:
    """Text as the value of a partition column, whose folders cannot tell empty text from NULL.

    Empty text becomes ``%``, and text that begins with ``%`` gets another one in
    front. All other values keep their usual folder names.
    """
    c = _col(c)
    return F.when((c == "") | c.startswith("%"), F.concat(F.lit("%"), c)).otherwise(c)


def text_of_folder(c: str | Column) -> Column:
    """The text that :func:`folder_text` was given."""
    c = _col(c)
    return F.when(c.startswith("%"), F.substring(c, F.lit(2), F.length(c))).otherwise(c)
