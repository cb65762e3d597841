"""String helpers that stay inside Spark's JVM expressions."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space: Java's plain \s misses the ideographic space
# U+3000 that listing pages put between a code and a name.
_OUTER_WS = r"(?U)^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Trim outer white space, Unicode spaces included; null stays null."""
    return F.regexp_replace(col, _OUTER_WS, "")


# A character reference (decimal, hexadecimal or named), or text up to the next.
_PIECE = r"&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&[0-9A-Za-z]+;|[^&]+|&"

# Named references; a no-break space reads as a space.
_NAMED = {f"&{name};": chr(code) for name, code in name2codepoint.items()} | {
    "&apos;": "'", "&nbsp;": " "}


def _character(code_point: Column) -> Column:
    """The character of a code point; a replacement character if there is none."""
    valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32BE")).otherwise("\ufffd")


def html_text(col: Column) -> Column:
    """Visible text of an HTML fragment: tags removed, references decoded once."""
    plain = F.regexp_replace(col, r"<[^>]*>", "")
    named = F.create_map(*[F.lit(x) for pair in _NAMED.items() for x in pair])
    decoded = F.transform(F.regexp_extract_all(plain, F.lit(_PIECE), F.lit(0)), lambda piece: (
        F.when(~piece.startswith("&"), piece)
        .when(piece.rlike("^&#[0-9]"), _character(F.regexp_extract(piece, "[0-9]+", 0).cast("bigint")))
        .when(piece.rlike("^&#"), _character(
            F.conv(F.regexp_extract(piece, "^&#.([0-9a-fA-F]+)", 1), 16, 10).cast("bigint")))
        .otherwise(F.coalesce(F.try_element_at(named, piece), piece))))
    return F.when(F.contains(plain, F.lit("&")), F.array_join(decoded, "")).otherwise(plain)
