"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text handled at once in a Python worker; a longer text forms a block of its own.
BLOCK_BYTES = 4 << 20


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` doesn't have, whatever the letter case."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = f"{name}_"
    return name


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The optimizer copies a column's expression into every place that uses it,
    lambdas included; a lambda variable is the one name it keeps.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def text_blocks(batches: Iterator[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text, and one row at least."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += int(size)
        yield batch.slice(start)


def texts_of(batch: pa.RecordBatch, text: str) -> list[str]:
    """The texts of a batch; null counts as empty."""
    return ["" if x is None else x for x in batch.column(text).to_pylist()]


def packed_rows(docs: DataFrame, **named: str) -> DataFrame:
    """``docs`` with all its columns inside ``row``, and copies of some of them under fixed names.

    Whatever else the table holds can't clash with the columns that an operator adds.
    """
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       *(F.col(f"`{c}`").alias(name) for name, c in named.items()))


def unpacked(rows: DataFrame, columns: list[str], extra: list[str] = (), **changed: Column) -> DataFrame:
    """The columns in ``row`` again, some of them replaced, and after them the ``extra`` ones."""
    return rows.select(*(changed[c].alias(c) if c in changed else F.col("row").getField(c).alias(c) for c in columns), *extra)
