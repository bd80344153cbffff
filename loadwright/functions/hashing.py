"""Row and column hashes (MD5 over a text form of each value).

Two encodings are offered:

* ``safe`` (default): each value becomes a token, ``~`` for NULL or
  ``<length>:<text>`` otherwise, and the MD5 is taken over the tokens
  concatenated. Distinct value lists always give distinct texts, and a
  NULL is a value like any other.
* ``plain``: the legacy form, the values' text concatenated with no
  separator. ``(1, 23)`` and ``(12, 3)`` give the same text, and one
  NULL makes the whole hash NULL.

Everything is a native Column expression, so hashing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.context import timestamp_literal

# Columns a stored row hash never covers: the hash itself and the load stamp.
HASH_EXCLUDED = ("hash_key", "etl_recorded_ts")

def text_form(c: Column, dtype: T.DataType) -> Column:
    """The canonical text of a value of type ``dtype`` (NULL stays NULL)."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        return _wall_clock_text(c)
    if isinstance(dtype, T.TimestampType):
        # instants are written as their UTC wall-clock time
        return _utc_text(F.unix_micros(c))
    if isinstance(dtype, T.DateType):
        return c.cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.lower(F.hex(c))
    if isinstance(dtype, T.MapType):
        return F.to_json(F.array_sort(F.map_entries(c)))
    if isinstance(dtype, (T.ArrayType, T.StructType)):
        return F.to_json(c)
    if isinstance(dtype, T.VariantType):
        return F.to_json(c)
    # integers, decimals (scale kept), booleans, floating point, intervals
    return c.cast("string")


def _pad(c: Column, width: int) -> Column:
    return F.lpad(c.cast("string"), width, "0")


def _wall_clock_text(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` of a plain timestamp, independent of the session time zone.

    (Formatting through the session zone would move wall-clock times that
    fall in a daylight-saving gap.)
    """
    micros = (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint") % 1_000_000
    return F.concat(F.substring(c.cast("string"), 1, 19), F.lit("."), _pad(micros, 6))


def _utc_text(micros: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC of an instant given as microseconds since the epoch."""
    day = F.floor(micros / F.lit(86_400_000_000))
    rest = micros - day * F.lit(86_400_000_000)
    return F.concat(F.date_from_unix_date(day.cast("int")).cast("string"), F.lit(" "),
                    _pad(F.floor(rest / 3_600_000_000), 2), F.lit(":"),
                    _pad(F.floor(rest / 60_000_000) % 60, 2), F.lit(":"),
                    _pad(F.floor(rest / 1_000_000) % 60, 2), F.lit("."),
                    _pad(rest % 1_000_000, 6))


def safe_token(c: Column, dtype: T.DataType) -> Column:
    t = text_form(c, dtype)
    return F.when(t.isNull(), F.lit("~")).otherwise(F.concat(F.length(t).cast("string"), F.lit(":"), t))


def _resolve(df: DataFrame, columns: Sequence[str] | None, exclude: Iterable[str]) -> list[T.StructField]:
    fields = {f.name: f for f in df.schema.fields}
    if columns is None:
        skip = set(exclude)
        return [f for f in df.schema.fields if f.name not in skip]
    unknown = [c for c in columns if c not in fields]
    if unknown:
        raise ValueError(f"unknown columns for hashing: {unknown}")
    return [fields[c] for c in columns]


def hash_text(df: DataFrame, columns: Sequence[str] | None = None, encoding: str = "safe",
              exclude: Iterable[str] = HASH_EXCLUDED) -> Column:
    """The text that :func:`row_hash` digests."""
    fields = _resolve(df, columns, exclude)
    if not fields:
        return F.lit("none")
    if encoding == "safe":
        return F.concat(*[safe_token(F.col(f"`{f.name}`"), f.dataType) for f in fields])
    if encoding == "plain":
        return F.concat(*[text_form(F.col(f"`{f.name}`"), f.dataType) for f in fields])
    raise ValueError(f"unknown hash encoding {encoding!r}")


def row_hash(df: DataFrame, columns: Sequence[str] | None = None, encoding: str = "safe",
             exclude: Iterable[str] = HASH_EXCLUDED) -> Column:
    """MD5 over ``columns`` (default: all but hash and load-stamp columns), in order.

    Naming an unknown column is an error. With no columns at all the hash
    is the MD5 of ``none``.
    """
    return F.md5(hash_text(df, columns, encoding, exclude))


def with_row_hash(df: DataFrame, name: str = "row_hash", columns: Sequence[str] | None = None,
                  encoding: str = "safe") -> DataFrame:
    return df.withColumn(name, row_hash(df, columns, encoding))


def with_key_value_hashes(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                          encoding: str = "safe", key_name: str = "key_hash_key",
                          value_name: str = "value_hash_key") -> DataFrame:
    """Add a hash over the key columns and one over the tracked values."""
    return df.withColumns({key_name: row_hash(df, keys, encoding),
                           value_name: row_hash(df, values, encoding)})


def stamp_rows(df: DataFrame, as_of, hash_col: str = "hash_key",
               recorded_col: str = "etl_recorded_ts", columns: Sequence[str] | None = None) -> DataFrame:
    """Add the whole-row hash and the run's load time to every row.

    Existing hash and load-stamp columns are left out of the hash and
    replaced.
    """
    base = df.drop(*[c for c in (hash_col, recorded_col) if c in df.columns])
    return base.withColumns({hash_col: row_hash(base, columns),
                             recorded_col: timestamp_literal(as_of)})
