"""User functions on DataFrames: map, flat-map, reduce-by-key and merge-by-key.

These are the slow path, for logic Spark's built-in expressions cannot
state. Each runs inside tasks over Arrow batches. ``reduce_by_key`` and
``merge_by_key`` combine every batch before the shuffle, so a hot key sends
one partial per batch rather than all its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_column(df: DataFrame, col: str, fn: Callable[[pd.Series], pd.Series], dtype: str | T.DataType,
               out: str | None = None) -> DataFrame:
    """Apply a vectorised function to one column: one value in, one out."""
    udf = F.pandas_udf(fn, dtype)
    return df.withColumn(out or col, udf(F.col(col)))


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str | T.StructType) -> DataFrame:
    """Apply a function to batches of rows; each batch may yield any number of rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    fn: Callable[[pd.Series], object],
    dtype: str,
) -> DataFrame:
    """Merge the values of each key with an associative, commutative function.

    ``fn`` folds a pandas Series into one value. It runs first on every
    batch of rows (a partial per key and batch), then on the partials of
    each key after the shuffle.
    """
    keys = list(keys)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields]
                       + [f"`{col}` {dtype}"])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.groupby(keys, dropna=False, sort=False)[col].agg(fn).reset_index()

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.groupby(keys, dropna=False, sort=False)[col].agg(fn).reset_index()

    partials = df.select(*keys, col).mapInPandas(partial, schema)
    return partials.groupBy(*keys).applyInPandas(final, schema)


def merge_by_key(df: DataFrame, keys: Sequence[str], merge: Callable[[tuple, tuple], tuple]) -> DataFrame:
    """Merge the rows of each key, two at a time; one row per key remains.

    ``merge`` takes the other columns of two rows as tuples and returns one
    such tuple. It must be associative and commutative. Rows arrive sorted by
    key after the shuffle, so a task holds one batch at a time, however many
    keys it has.
    """
    keys = list(keys)
    df = df.select(*keys, *[c for c in df.columns if c not in keys])
    n = len(keys)

    def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple, tuple] = {}
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                key, value = row[:n], row[n:]
                found[key] = merge(found[key], value) if key in found else value
            yield to_batch([key + value for key, value in found.items()], batch.schema)

    def merged_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, schema = None, None
        for batch in batches:
            schema, done = batch.schema, []
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if last is not None and last[:n] == row[:n]:
                    last = row[:n] + merge(last[n:], row[n:])
                else:
                    done += [last] if last is not None else []
                    last = row
            yield to_batch(done, schema)
        if last is not None:
            yield to_batch([last], schema)

    partials = df.mapInArrow(merged, df.schema)
    return partials.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merged_in_order, df.schema)
