"""JSON expressions: object test, key projection, plain value text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(c) -> Column:
    """True when the text parses as a JSON object (not an array, scalar or bad text)."""
    col = F.col(c) if isinstance(c, str) else c
    # The keys are read before an error further on; as an array's only item the text has to be right to its end.
    one = F.json_array_length(F.concat(F.lit("["), col, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(col).isNotNull() & one, F.lit(False))


def as_variant_map(c) -> Column:
    """JSON object text to MAP<STRING, VARIANT>, keeping numbers as numbers."""
    return F.from_json(F.col(c) if isinstance(c, str) else c, "map<string,variant>")


def keep_keys(json_text, key_list_text) -> Column:
    """JSON object text of the keys named in a comma list (exact, untrimmed)."""
    names = F.split(F.col(key_list_text) if isinstance(key_list_text, str) else key_list_text,
                    ",")
    return F.to_json(F.map_filter(as_variant_map(json_text),
                                  lambda k, v: F.array_contains(names, k)))


def strip_fraction_zeros(text: Column) -> Column:
    """'602.20' -> '602.2', '99.00' -> '99'; text without a '.' is unchanged."""
    trimmed = F.regexp_replace(F.regexp_replace(text, "0+$", ""), "\\.$", "")
    return F.when(text.contains("."), trimmed).otherwise(text)


def variant_text(v: Column) -> Column:
    """A JSON value as plain text: strings unquoted, numbers without trailing zeros."""
    text = v.cast("string")
    return F.when(F.schema_of_variant(v) == "STRING", text).otherwise(strip_fraction_zeros(text))
