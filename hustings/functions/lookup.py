"""Small lookup tables applied as broadcast maps or broadcast joins.

Lexicons, emoji names, region names and the candidate roster are dimension
tables whose size does not grow with the post volume. Every helper here checks
that bound before a table is shipped to executors; reading at most
``max_rows + 1`` rows proves it without scanning an oversized table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bounds for the dimension tables. They are far above the real sizes
# (tens to thousands of rows) and keep broadcast payloads in the megabytes.
MAX_LOOKUP_ROWS = 200_000
MAX_BROADCAST_ROWS = 2_000_000


class LookupTooLarge(ValueError):
    """A lookup table exceeded the bound that makes broadcasting safe."""


def bounded_rows(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> list:
    """Fetch a small table's rows, failing if it holds more than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise LookupTooLarge(f"lookup table has more than {max_rows} rows")
    return rows


def map_literal(pairs: list[tuple]) -> Column:
    """A literal map column built from (key, value) pairs; empty pairs give an empty map."""
    if not pairs:
        return F.create_map().cast("map<string,string>")
    keys = F.array(*[F.lit(k) for k, _ in pairs])
    values = F.array(*[F.lit(v) for _, v in pairs])
    return F.map_from_arrays(keys, values)


def lookup_map(df: DataFrame, key: str, value: str,
               max_rows: int = MAX_LOOKUP_ROWS) -> Column:
    """A map column from a two-column dimension table; later keys do not override earlier ones."""
    seen: dict = {}
    for row in bounded_rows(df.select(key, value).where(F.col(key).isNotNull()), max_rows):
        seen.setdefault(row[0], row[1])
    return map_literal(sorted(seen.items()))


class LookupSet(tuple):
    """A bounded set of literal values for membership tests inside expressions.

    A test against more than a handful of values is planned as a hash-set
    lookup (``InSet``), also inside higher-order functions, so its cost does
    not grow with the size of the set.
    """


def lookup_set(values: list[str]) -> LookupSet:
    """The distinct non-null values, sorted, as a ``LookupSet``."""
    return LookupSet(sorted({v for v in values if v is not None}))


def contains_key(lookup: "Column | LookupSet", key: Column) -> Column:
    """True when ``key`` is in ``lookup`` (a ``LookupSet`` or the keys of a map column); null keys give false."""
    if isinstance(lookup, LookupSet):
        if not lookup:
            return F.lit(False)
        return F.coalesce(key.isin(*lookup), F.lit(False))
    return F.coalesce(F.try_element_at(lookup, key).isNotNull(), F.lit(False))


def _known_keys(wanted: DataFrame) -> tuple[DataFrame, LookupSet | None]:
    """The distinct values of a one-column table as ``_key``, and as a literal set if they are few enough."""
    keys = wanted.toDF("_key").where("_key IS NOT NULL").distinct()
    rows = keys.limit(MAX_LOOKUP_ROWS + 1).collect()
    return keys, lookup_set([r[0] for r in rows]) if len(rows) <= MAX_LOOKUP_ROWS else None


def rows_with_key(df: DataFrame, keys: Column, wanted: DataFrame, row_key: str) -> DataFrame:
    """Rows of ``df`` whose array ``keys`` holds some value of the one-column table ``wanted``.

    A small table is tested row by row as a literal set, without a shuffle. For
    a larger one the keys are joined, and the rows found by ``row_key``, which
    must be unique.
    """
    keys = F.coalesce(keys, F.array().cast("array<string>"))
    table, few = _known_keys(wanted)
    if few is not None:
        return df.where(F.exists(keys, lambda k: contains_key(few, k)))
    found = df.select(row_key, F.explode(F.array_distinct(keys)).alias("_key")).join(table, "_key", "left_semi")
    return df.join(found.select(row_key).distinct(), row_key, "left_semi").select(df.columns)


def explode_known(df: DataFrame, keys: Column, wanted: DataFrame, name: str) -> DataFrame:
    """``df`` once per distinct value of its array ``keys`` that the one-column table ``wanted`` holds, as ``name``."""
    keys = F.array_distinct(F.coalesce(keys, F.array().cast("array<string>")))
    table, few = _known_keys(wanted)
    if few is not None:
        return df.withColumn(name, F.explode(F.filter(keys, lambda k: contains_key(few, k))))
    return df.withColumn(name, F.explode(keys)).join(table.withColumnRenamed("_key", name), name, "left_semi")


def broadcast_if_source_bounded(df: DataFrame, source: DataFrame,
                                max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` when ``source``, which has at least as many rows, holds at most ``max_rows``.

    Used when ``df`` is derived from a stored table (one row per key of it at
    most), so the bound is proven by counting the stored rows instead of
    computing ``df`` twice.
    """
    n = source.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join for ``df`` only when it holds at most ``max_rows`` rows.

    Beyond the bound the table is returned unhinted, so the join falls back to
    a shuffle join chosen by adaptive execution.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
