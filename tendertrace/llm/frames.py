"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fresh(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores in front, so that no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body uses it.

    Inside the lambdas of array functions, a plain column expression would be computed again for
    every element; a bound one is a variable.
    """
    return F.transform(F.array(value), body).getItem(0)


def squeezed(df: DataFrame, text: str, size: str) -> DataFrame:
    """``df`` with ``text`` compressed for a shuffle, and its number of bytes in ``size`` (null texts: null).

    Texts are compressed one by one, to less than half as a rule.
    """
    schema = T.StructType([*(T.StructField(f.name, T.BinaryType()) if f.name == text else f for f in df.schema), T.StructField(size, T.LongType())])

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for part in by_bytes(batches, text, 8 << 20):
            raw = part.column(text).cast(pa.binary()).to_pylist()
            small = pa.array([None if x is None else codec.compress(x, asbytes=True) for x in raw], pa.binary())
            columns = [small if n == text else c for n, c in zip(part.schema.names, part.columns, strict=True)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([None if x is None else len(x) for x in raw], pa.int64())], names=schema.fieldNames())

    return df.mapInArrow(squeeze, schema)


def expanded(batches: Iterator[pa.RecordBatch], text: str, size: str, most: int) -> Iterator[pa.RecordBatch]:
    """The batches of a ``squeezed`` table with their texts restored, in slices of about ``most`` bytes of text."""
    codec = pa.Codec("zstd")
    for batch in batches:
        sizes = batch.column(size).to_pylist()
        start = 0
        while start < len(sizes):
            stop, total = start, 0
            while stop < len(sizes) and (stop == start or total + (sizes[stop] or 0) <= most):
                total, stop = total + (sizes[stop] or 0), stop + 1
            part = batch.slice(start, stop - start)
            small = part.column(text).to_pylist()
            raw = [None if x is None else codec.decompress(x, n, asbytes=True) if n else b"" for x, n in zip(small, sizes[start:stop], strict=True)]
            restored = pa.array(raw, pa.binary()).cast(pa.string())
            yield part.set_column(part.schema.get_field_index(text), text, restored)
            start = stop


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose ``column`` (a string or binary one) holds about ``most`` bytes at most.

    A single longer value is a slice of its own. Keeps the memory of a Python worker bounded when
    texts are long. What Arrow has set aside is given back after each batch, as idle workers live on.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if total + size > most and i > start:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start)
        pa.default_memory_pool().release_unused()
