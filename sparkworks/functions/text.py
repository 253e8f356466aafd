"""Column expressions for splitting, trimming and measuring strings."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkworks.functions import ColumnOrName, as_column

# Whitespace other than the space character. Vertical tabs and no-break spaces do not split words.
_OTHER_WHITE_SPACE = r"[\t\r\n\f]"
# Trimming removes the space and all control characters below it.
_TRIM_CHARACTERS = "".join(map(chr, range(0x21)))
_FIRST_VISIBLE_CHARACTER = chr(0x21)


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Replace each whitespace character with a space, preserving byte offsets."""
    return F.regexp_replace(text, _OTHER_WHITE_SPACE, " ")


def positional_fields(text: ColumnOrName, separator: str) -> Column:
    """Split on a literal separator from left to right, preserving empty fields."""
    return F.split(text, re.escape(separator))


def packed_fields(text: ColumnOrName, separator: str) -> Column:
    """Split on a literal separator and drop empty fields, shifting later fields left."""
    return F.array_remove(positional_fields(text, separator), "")


def words(text: ColumnOrName) -> Column:
    """Split into non-empty tokens on space, tab, CR, LF and form feed."""
    return packed_fields(normalize_whitespace(text), " ")


def space_pieces(text: ColumnOrName) -> Column:
    """Split on single spaces, dropping trailing empty tokens.

    An empty string returns one empty token. A string containing only spaces returns null.
    """
    text = as_column(text)
    trimmed = F.rtrim(text)
    return F.when((trimmed != "") | (text == ""), positional_fields(trimmed, " "))


def has_fields(fields: ColumnOrName, min_count: int) -> Column:
    """Return whether an array has at least ``min_count`` fields, ignoring trailing empty ones."""
    last_required = F.get(fields, min_count - 1)
    tail_max = F.array_max(F.slice(fields, min_count, F.size(fields)))
    return F.coalesce((last_required != "") | (tail_max != ""), F.lit(False))


def trim(text: ColumnOrName) -> Column:
    """Remove characters up to U+0020 from both ends; Spark's ``trim`` would leave tabs."""
    text = as_column(text)
    # Fast path: comparing the end characters is much cheaper than looking them up in the trim set.
    is_trimmed = (text >= _FIRST_VISIBLE_CHARACTER) & (
        F.substring(text, -1, 1) >= _FIRST_VISIBLE_CHARACTER
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(_TRIM_CHARACTERS)))


def utf8_length(text: ColumnOrName) -> Column:
    """Return the length in UTF-8 bytes as a ``bigint``, or 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
