"""Number rules for Chilean-format text, as JVM column expressions.

Three rules exist in the published tables and they disagree on purpose:

* ``rewrite_number_tokens``: inside free text, each number token loses its
  thousands dots and its decimal comma becomes a dot (``1.234,56`` -> ``1234.56``,
  ``12.34`` stays). It is not idempotent.
* ``locale_number``: a whole cell, every dot dropped and the comma made a dot
  (``12.34`` -> 1234).
* ``plain_decimal``: a cell that is already a plain decimal (``-12.5``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number token: thousands groups with an optional decimal comma, or digits with a
# decimal comma, or bare digits. ASCII digits; word boundaries are Unicode-aware.
NUMBER_TOKEN = r"\b[0-9]{1,3}(?:\.[0-9]{3})*(?:,[0-9]+)?\b|\b[0-9]+(?:,[0-9]+)\b|\b[0-9]+\b"
_TOKEN_JAVA = "(?U)" + NUMBER_TOKEN

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
SIGNED_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Characters stripped at both ends of a cell: ASCII and Unicode spaces.
_EDGE_SPACE = r"^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$"


def strip_space(c: Column) -> Column:
    """Trims whitespace of any kind, including no-break spaces."""
    return F.regexp_replace(c, F.lit("(?U)" + _EDGE_SPACE), F.lit(""))


def rewrite_number_tokens(c: Column) -> Column:
    """Per token: drop '.', turn ',' into '.'; the rest of the text is kept."""
    pieces = F.split(c, _TOKEN_JAVA, -1)
    tokens = F.regexp_extract_all(c, F.lit(_TOKEN_JAVA), 0)
    fixed = F.concat(F.transform(tokens, lambda t: F.translate(t, ",.", ".")), F.array(F.lit("")))
    joined = F.array_join(F.zip_with(pieces, fixed, lambda p, t: F.concat(p, t)), "")
    return F.when(c.isNotNull(), joined)


def plain_decimal(c: Column, pattern: str = PLAIN_DECIMAL) -> Column:
    """The trimmed text as a double when it is a plain decimal, else null."""
    t = strip_space(c)
    return F.when(t.rlike(pattern), t.cast("double"))


def locale_number(c: Column) -> Column:
    """Whole-cell rule: every '.' dropped, ',' to '.', then a plain decimal."""
    t = F.translate(strip_space(c), ",.", ".")
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def token_number(c: Column) -> Column:
    """Token rule, then a plain decimal: the value of a table cell."""
    return plain_decimal(rewrite_number_tokens(c))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)
