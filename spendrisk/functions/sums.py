"""Sums of arrays over a whole table, such as gradients and matrices of squares."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Results of at most so many tasks go to the driver at once; others are added up in pieces of so many values.
GROUPS, PIECE = 16, 65_536
SCHEMA = pa.schema([("part", pa.int32()), ("sums", pa.list_(pa.float64()))])


def _rows(part: int, sums: np.ndarray) -> pa.Table:
    return pa.table([pa.array([part], pa.int32()), pa.ListArray.from_arrays(pa.array([0, len(sums)], pa.int32()), pa.array(sums))], schema=SCHEMA)


def _total(found: Iterator[np.ndarray]) -> np.ndarray | None:
    sums = next(found, None)
    if sums is not None:
        sums = sums.copy()
        for one in found:
            sums += one
    return sums


def sum_arrays(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], tasks: int | None = None) -> np.ndarray | None:
    """What ``measure`` finds in each batch of rows, summed place by place; ``None`` without rows.

    Each task adds up its own batches. Long results are cut into pieces; all results for a piece are added up
    in one task, and the Spark driver gets every sum once. If ``rows`` are known to have no more ``tasks`` than
    ``GROUPS``, their results go to the driver at once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _total(measure(b) for b in batches if len(b))
        for start in range(0, 0 if sums is None else len(sums), PIECE):
            yield from _rows(start // PIECE, sums[start : start + PIECE]).to_batches()

    def join(found: pa.Table) -> pa.Table:
        return _rows(found.column("part")[0].as_py(), _total(s.values.to_numpy() for s in found.column("sums")))

    names = "part int, sums array<double>"
    found = rows.mapInArrow(run, names)
    if tasks is None or tasks > GROUPS:
        found = found.groupBy("part").applyInArrow(join, names)
    pieces: dict[int, np.ndarray] = {}
    for batch in found.toArrow().to_batches():
        for part, sums in zip(batch.column("part").to_pylist(), batch.column("sums"), strict=True):
            pieces[part] = pieces.get(part, 0) + sums.values.to_numpy()
    return np.concatenate([pieces[part] for part in sorted(pieces)]) if pieces else None
