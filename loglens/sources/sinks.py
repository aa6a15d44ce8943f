"""Sinks that write job results as text.

Fields are joined with a separator and written with the plain text writer: no
header, no quoting, no trimming (the CSV writer trims and quotes by default). A
null field is written as an empty string rather than being skipped, so fields
never shift. Every sink replaces its output folder and refuses a folder that
overlaps an input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.sources.paths import refuse_overlap


def delimited_line(cols: Sequence[Column | str], sep: str = "\t") -> Column:
    fields = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
              for c in cols]
    return F.concat_ws(sep, *fields)


def write_delimited(df: DataFrame, path: str, cols: Sequence[str] | None = None,
                    sep: str = "\t", mode: str = "overwrite",
                    inputs: Sequence[str] = ()) -> None:
    """Write ``cols`` (default: all) as one separator-joined line per row.

    Row order is kept: a sorted frame gives files whose concatenation in part
    order is sorted.
    """
    refuse_overlap(path, *inputs)
    cols = list(df.columns) if cols is None else list(cols)
    df.select(delimited_line(cols, sep).alias("value")).write.mode(mode).text(path)


def adjacency_line(keys: Sequence[str], values: str, key_sep: str = "-") -> Column:
    """``k1-k2:v1,v2`` from key columns and an array column."""
    key = F.concat_ws(key_sep, *[F.col(k) for k in keys])
    return F.concat(key, F.lit(":"), F.array_join(F.col(values), ","))


def write_adjacency(df: DataFrame, path: str, keys: Sequence[str], values: str,
                    key_sep: str = "-", mode: str = "overwrite", inputs: Sequence[str] = ()) -> None:
    """Write one ``key:v1,v2,...`` line per row (``a-b:...`` for two keys)."""
    refuse_overlap(path, *inputs)
    df.select(adjacency_line(keys, values, key_sep).alias("value")).write.mode(mode).text(path)


def write_partitioned(df: DataFrame, path: str, by: str, sort_by: Sequence[str],
                      cols: Sequence[str], sep: str = "\t", mode: str = "overwrite",
                      inputs: Sequence[str] = ()) -> None:
    """Write one ``by=value`` folder per non-empty value, rows sorted by ``sort_by``.

    Rows are range-partitioned on ``(by, *sort_by)``: a large bucket spreads over
    several tasks and files, each file sorted, instead of one task per bucket.
    The ``by`` column is carried by the folder name, not the lines.
    """
    refuse_overlap(path, *inputs)
    keys = [by, *sort_by]
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .select(F.col(by), delimited_line(cols, sep).alias("value"))
     .write.mode(mode).partitionBy(by).text(path))


def write_routed(df: DataFrame, path: str, route: str, cols: Sequence[str],
                 sort_by: Sequence[str] = (), sep: str = "\t", mode: str = "overwrite",
                 inputs: Sequence[str] = ()) -> None:
    """Send each row to the ``route=value`` folder of its route column, without
    the route in the line; a route with no rows gets no folder. Duplicates stay."""
    refuse_overlap(path, *inputs)
    out = df.sortWithinPartitions(route, *sort_by) if sort_by else df
    (out.select(F.col(route), delimited_line(cols, sep).alias("value"))
     .write.mode(mode).partitionBy(route).text(path))
