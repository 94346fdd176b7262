"""Keyed-stream operators as DataFrame transforms.

Each works on a batch or a streaming DataFrame with a ``key`` column and
never reorders, deduplicates or shuffles rows: a repeated key is a new
event, not an update. Use them with ``DataFrame.transform``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_values(df: DataFrame, key: str = "key", **fields: Column | None) -> DataFrame:
    """One row out per row in: add or overwrite value fields (a None drops one); the key is untouched."""
    if key in fields:
        raise ValueError("map_values cannot change the key; use select_key")
    keep = [c for c in df.columns if c not in fields]
    added = [col.alias(name) for name, col in fields.items() if col is not None]
    return df.select(*keep, *added)


def select_key(df: DataFrame, key_expr: Column, key: str = "key") -> DataFrame:
    """Derive the key from the record (for example its id). No shuffle: rows keep their partition."""
    return df.withColumn(key, key_expr.cast("string"))


def flat_map(df: DataFrame, elements: Column, name: str = "element", position: str | None = "position") -> DataFrame:
    """Zero or more rows per row: one per element of an array expression.

    Other columns are repeated on every output row; ``position`` (0-based)
    is added unless None. Rows with a null or empty array produce nothing.
    """
    others = [c for c in df.columns]
    if position is None:
        return df.select(*others, F.explode(elements).alias(name))
    return df.select(*others, F.posexplode(elements).alias(position, name))


def merge(*frames: DataFrame) -> DataFrame:
    """Bag union of same-typed frames or streams by column name; duplicates are kept."""
    if not frames:
        raise ValueError("merge needs at least one frame")
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def branch(df: DataFrame, label: Column, name: str) -> DataFrame:
    """The rows of a named split whose label equals ``name``."""
    return df.filter(label == F.lit(name))

