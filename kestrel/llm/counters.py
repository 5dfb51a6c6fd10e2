"""Counts over a whole corpus in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 4096


def count_cells(df: DataFrame, cells: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
                size: int) -> np.ndarray:
    """How often each number below ``size`` occurs in what ``cells`` yields for
    the rows of ``df``.

    Each task counts into one array and sends it on in blocks, each in the
    narrowest integer type that holds it; the blocks are summed by key.  Only
    the result, whose size does not depend on the data, reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for found in cells(batches):
            np.add.at(total, found, 1)
        yield _blocks({i: total[i * BLOCK:(i + 1) * BLOCK] for i in range(-(-size // BLOCK))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, width, counts in zip(*(c.to_pylist() for c in batch.columns)):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, f"<u{width}").astype(np.int64)
        yield _blocks(sums)

    schema = "block int, width int, counts binary"
    summed = df.mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    total = np.zeros(-(-size // BLOCK) * BLOCK, np.int64)
    for row in summed.collect():
        values = np.frombuffer(row["counts"], f"<u{row['width']}")
        total[row["block"] * BLOCK:row["block"] * BLOCK + len(values)] = values
    return total[:size]


def _blocks(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    rows = []
    for block, counts in sums.items():
        if counts.any():
            width = np.min_scalar_type(counts.max()).itemsize
            rows.append((block, width, counts.astype(f"<u{width}").tobytes()))
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary()))],
        ["block", "width", "counts"])
