"""Text cleaning and CSV-line splitting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after a separating comma: runs of plain characters and quoted
# chunks; a quote that is never closed runs to the end of the line.  Possessive
# quantifiers keep the Java regex engine from backtracking on long cells.
_FIELD = r',((?:[^",]++|"[^"]*+"?+)*+)'

# A field that opens with a quote: the quoted part (doubled quotes inside),
# an optional closing quote, and whatever follows it.
_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"?+(.*)$'


def strip_controls(c: Column) -> Column:
    """Remove leading and trailing characters with code point up to U+0020."""
    return F.regexp_replace(c, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def strip_trailing_cr(c: Column) -> Column:
    """Remove exactly one carriage return at the end of a line."""
    return F.regexp_replace(c, r"\r\z", "")


def strip_bom(c: Column) -> Column:
    return F.regexp_replace(c, r"^\x{FEFF}", "")


# Unicode white space: the separators (Zs, line and paragraph separators) and
# the control characters that act as white space, tab to carriage return,
# U+001C to U+001F and U+0085.
_WHITE_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"


def is_blank_unicode(c: Column) -> Column:
    """True for a non-empty text made only of Unicode white space."""
    return (F.length(c) > 0) & c.rlike(r"\A" + _WHITE_SPACE + r"+\z")


def csv_fields(line: Column) -> Column:
    """Split a line at commas that are outside double quotes.

    Every quote toggles between inside and outside; the fields keep their
    quotes.  An empty line is one empty field.
    """
    return F.when(line == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1))


def unquote_field(field: Column) -> Column:
    """Standard CSV unquoting: enclosing quotes removed, ``""`` read as ``"``."""
    inner = F.regexp_extract(field, _QUOTED, 1)
    rest = F.regexp_extract(field, _QUOTED, 2)
    return F.when(field.startswith('"'),
                  F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)


def cp437_text(raw: Column) -> Column:
    """Decode bytes as code page 437 (every byte maps to one character).

    Bytes are first read as ISO-8859-1, whose code points equal the byte
    values; the upper half is then mapped to the code page 437 characters.
    The mapping comes from Python's own codec, not from a hand-written table.
    """
    high = bytes(range(0x80, 0x100))
    return F.translate(F.decode(raw, "ISO-8859-1"), high.decode("latin-1"), high.decode("cp437"))
