"""Text encodings shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_ASCII = r"[^\x00-\x7F]"


def ascii_json(json_text: Column) -> Column:
    """Rewrite JSON text so that every non-ASCII character is a \\uXXXX escape (UTF-16
    code units, lower-case hex, surrogate pairs beyond the basic plane), the ASCII-only
    spelling most JSON writers produce by default. Pure-ASCII text is returned as is."""

    def escape(ch: Column) -> Column:
        units = F.lower(F.hex(F.encode(ch, "UTF-16BE")))
        return F.when(
            ch.rlike(_NON_ASCII),
            F.concat(F.lit("\\u"), F.array_join(F.regexp_extract_all(units, F.lit("...."), 0), "\\u")),
        ).otherwise(ch)

    chars = F.regexp_extract_all(json_text, F.lit("(?s)."), 0)
    return F.when(json_text.rlike(_NON_ASCII), F.array_join(F.transform(chars, escape), "")).otherwise(json_text)
