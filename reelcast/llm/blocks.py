"""Blocks of rows, so that a set of queries can be compared with a whole table block by block.

A table is packed into few rows that each hold many of its own. Every block of queries then meets every
block of the table in one row of a join, whose tasks compare them in memory. The blocks bound that memory,
and neither side is gathered or broadcast unless Spark finds it small.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from reelcast.llm.graphs import stored


def packed(df: DataFrame, rows: int, name: str) -> DataFrame:
    """The table in blocks of at most ``rows`` rows of a partition each, as one binary column."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        held = 0
        for batch in batches:
            while batch.num_rows:
                part, batch = batch.slice(0, rows - held), batch.slice(rows - held)
                waiting.append(part)
                held += part.num_rows
                if held == rows:
                    yield _block(waiting, name)
                    waiting, held = [], 0
        if held:
            yield _block(waiting, name)

    return df.mapInArrow(pack, f"{name} binary")


def query_blocks(df: DataFrame, rows: int) -> DataFrame:
    """Queries in full blocks, as the column ``asked``, written once because every task on the table reads them."""
    queries = stored(df, "queries")
    return stored(packed(queries.coalesce(max(1, -(-queries.count() // rows))), rows, "asked"), "queries")


def _block(batches: list[pa.RecordBatch], name: str) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema) as out:
        for batch in batches:
            out.write_batch(batch)
    return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], [name])


def unpacked(block: pa.Scalar) -> pa.Table:
    """The rows of a block."""
    return pa.ipc.open_stream(block.as_buffer()).read_all().combine_chunks()


def compared(queries: DataFrame, table: DataFrame, compare, schema: str) -> DataFrame:
    """What ``compare(query rows, table rows)`` returns for each pair of blocks, as one table.

    They come from ``query_blocks`` and from ``packed``, with the column ``block``.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, block in zip(batch.column("asked"), batch.column("block")):
                yield compare(unpacked(asked), unpacked(block))

    return table.crossJoin(queries).select("asked", "block").mapInArrow(each, schema)
