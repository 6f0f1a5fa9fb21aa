"""Text decoding and cleanup of landed responses, as JVM column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cp1252_c1() -> str:
    """What bytes 0x80-0x9F mean in windows-1252; unassigned bytes map to themselves."""
    out = []
    for b in range(0x80, 0xA0):
        try:
            out.append(bytes([b]).decode("cp1252"))
        except UnicodeDecodeError:
            out.append(chr(b))
    return "".join(out)


_C1 = "".join(chr(b) for b in range(0x80, 0xA0))
_CP1252 = _cp1252_c1()

# Declared charsets the decoder honours, lower-cased.
WINDOWS_1252 = "windows-1252"
LATIN_1 = "iso-8859-1"


def decode_content(content: Column, charset: Column) -> tuple[Column, Column]:
    """Bytes to text: UTF-8 when valid, else the declared single-byte charset, else Latin-1.

    Returns ``(text, encoding)`` where encoding is 'utf-8', 'declared' or 'latin-1'.
    """
    as_utf8 = content.cast("string")
    is_utf8 = F.is_valid_utf8(as_utf8)
    latin = F.decode(content, "ISO-8859-1")
    cs = F.lower(F.trim(charset))
    declared = cs.isin(WINDOWS_1252, LATIN_1)
    text = (
        F.when(is_utf8, as_utf8)
        .when(cs == WINDOWS_1252, F.translate(latin, _C1, _CP1252))
        .otherwise(latin)
    )
    encoding = (
        F.when(is_utf8, F.lit("utf-8")).when(declared, F.lit("declared")).otherwise(F.lit("latin-1"))
    )
    return F.when(content.isNotNull(), text), F.when(content.isNotNull(), encoding)


def clean_mojibake(c: Column) -> Column:
    """Deletes every 'Â' and turns each no-break space into a space."""
    return F.replace(F.replace(c, F.lit("\u00c2"), F.lit("")), F.lit("\u00a0"), F.lit(" "))


def is_text_type(content_type: Column) -> Column:
    return content_type.isNull() | F.lower(content_type).startswith("text/")
