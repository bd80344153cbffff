"""Semi-structured JSON payloads to typed columns.

The payload is parsed once into a VARIANT (``try_parse_json``: invalid
JSON gives NULL, never a failure) and each path is read with a type
check, so a value of the wrong JSON type yields NULL instead of being
coerced (the string ``"7"`` is not the integer 7).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def typed_path(v: Column, path: str, kind: str) -> Column:
    """The value at ``path`` if its JSON type fits ``kind``, else NULL.

    ``kind`` is ``int`` (number without fraction), ``double`` (any
    number), ``string`` or ``array<string>``.
    """
    k = _kind(v, path)
    if kind in ("int", "bigint"):
        ok = k.isin(*INTEGER_TYPES)
    elif kind == "double":
        ok = F.lit(False)
        for p in NUMBER_PREFIXES:
            ok = ok | k.startswith(p)
    elif kind == "string":
        ok = k == F.lit("STRING")
    elif kind.startswith("array"):
        ok = k.startswith("ARRAY")
    else:
        raise ValueError(f"unsupported kind {kind!r}")
    return F.when(ok, F.try_variant_get(v, path, kind))


def strict_json(text: Column) -> Column:
    """``text`` as VARIANT if the whole of it is one JSON value, else NULL.

    The parser stops after the first value; text after it shows once the
    text stands inside an array and inside an object.
    """
    whole = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull())
    return F.when(whole, F.try_parse_json(text))


def variant_columns(df: DataFrame, source: str, fields: Mapping[str, tuple[str, str]],
                    keep: list[str]) -> DataFrame:
    """Parse ``source`` and add one typed column per ``name: (path, kind)``."""
    v = strict_json(F.col(source))
    parsed = df.select(*keep, v.alias("_v"))
    return parsed.select(*keep, *[typed_path(F.col("_v"), path, kind).alias(name)
                                  for name, (path, kind) in fields.items()])


def text_elements(df: DataFrame, source: str, key: str, keep: list[str], name: str) -> DataFrame:
    """One row per element of the array at ``key`` of the JSON object in ``source``, in order.

    Each row has ``keep``, the element's ``position`` from 0, and its text as ``name``, NULL for an element that isn't a JSON string.
    A row without elements (no object, no array, or an empty one) gives one row with a NULL position.
    """
    value = F.try_variant_get(strict_json(F.col(source)), f"$['{key}']", "variant")
    items = F.when(F.schema_of_variant(value).startswith("ARRAY"), F.try_variant_get(value, "$", "array<variant>"))
    rows = df.select(*keep, F.posexplode_outer(items).alias("position", "_item"))
    is_text = F.schema_of_variant("_item") == "STRING"
    return rows.select(*keep, "position", F.when(is_text, F.try_variant_get("_item", "$", "string")).alias(name))
