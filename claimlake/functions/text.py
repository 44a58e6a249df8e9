"""Text repair for operator names and search folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a name: everything Unicode counts as
# white space plus the information separators U+001C to U+001F.
STRIP_CLASS = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def repair_mojibake(text: Column) -> Column:
    """Undo UTF-8 text that was decoded as Latin-1.

    When every character is at most U+00FF and those characters, taken as
    Latin-1 bytes, form valid UTF-8, the bytes are decoded as UTF-8; otherwise
    the text is returned unchanged (so real Latin-1 accents survive).
    """
    latin1_only = text.rlike(r"^[\x{00}-\x{FF}]*+\z")
    decoded = F.try_validate_utf8(F.encode(text, "ISO-8859-1").cast("string"))
    return F.when(latin1_only & decoded.isNotNull(), decoded).otherwise(text)


def strip_text(text: Column) -> Column:
    """Remove leading and trailing white space of any kind; inner spaces stay."""
    return F.regexp_replace(text, f"^{STRIP_CLASS}+|{STRIP_CLASS}+$", "")


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only; accented letters keep their case."""
    return F.translate(text, UPPER_ASCII, LOWER_ASCII)
