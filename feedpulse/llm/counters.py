"""Counter tables of fixed size that tasks fill and Spark adds up."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 16


def blocks(table: np.ndarray) -> list[tuple[int, bytes]]:
    """``(block, counts)`` for the parts of a task's ``table`` that aren't all zero.

    ``counts`` holds a bit for each counter, set if it is above zero, then the values of those counters:
    first all their lowest bytes, then all second ones and so on. Mostly zero, it compresses well.
    """
    out = []
    for i, part in enumerate(table.reshape(-1, BLOCK)):
        if len(values := part[part > 0]):
            out.append((i, np.packbits(part > 0).tobytes() + values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()))
    return out


def add_up(df: DataFrame, size: int, finish: Callable[[np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """The sum of all tasks' tables (block int, counts binary), which has ``size`` counters.

    Every task adds up its blocks as they come, so neither the number of tasks nor the corpus matters
    for memory; the driver gets the ``size`` sums, or the single bytes that ``finish`` makes of a block's.
    """
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = np.frombuffer(counts.as_py(), np.uint8)
                above_zero = np.unpackbits(data[: BLOCK // 8]).view(bool)
                own = sums.setdefault(block, np.zeros(BLOCK, np.int64))
                own[above_zero] += np.ascontiguousarray(data[BLOCK // 8 :].reshape(4, -1).T).view("<u4").ravel()
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([(finish(x) if finish else x.astype("<i8")).tobytes() for x in sums.values()], pa.binary())], ["block", "counts"])

    table = np.zeros(size, np.int8 if finish else np.int64)
    for row in df.where(F.col("block").isNotNull()).select("block", "counts").repartition("block").mapInArrow(total, "block int, counts binary").toLocalIterator():
        table[row["block"] * BLOCK : (row["block"] + 1) * BLOCK] = np.frombuffer(row["counts"], table.dtype)
    return table
