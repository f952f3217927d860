"""Count matrices computed per task and summed by row in Spark, with either a fixed shape or one row per key."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiffin.llm.arrays import find_runs

Shape = tuple[int, int]
CellExtractor = Callable[
    [Iterable[pa.RecordBatch]], Iterator[tuple[np.ndarray | int, np.ndarray | int]]
]

SPARSE_COUNTS_SCHEMA = "columns array<int>, counts array<long>"
_SPARSE_ROW_SCHEMA = f"row int, {SPARSE_COUNTS_SCHEMA}"


def count_cells(df: DataFrame, extract_cells: CellExtractor, shape: Shape) -> DataFrame:
    """Count the (row, column) indices yielded by `extract_cells` in each partition, and return them as sparse rows."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros(shape, np.int64)
        for row, column in extract_cells(batches):
            np.add.at(matrix.ravel(), np.int64(shape[1]) * row + column, 1)
        yield _to_sparse(matrix)

    return df.mapInArrow(count_partition, _SPARSE_ROW_SCHEMA)


def map_totals(
    partial_counts: DataFrame,
    shape: Shape,
    func: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Repartition by matrix row and apply `func` to each partition's summed matrix, in which other rows are zero."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield func(_to_dense(batches, shape))

    return partial_counts.repartition("row").mapInArrow(aggregate_partition, schema)


def collect_totals(partial_counts: DataFrame, shape: Shape) -> np.ndarray:
    """Collect the summed matrix to the driver. Each row is transferred once, regardless of the number of tasks."""
    return _to_dense(
        map_totals(partial_counts, shape, _to_sparse, _SPARSE_ROW_SCHEMA)
        .toArrow()
        .to_batches(),
        shape,
    )


def sparse_counts(
    rows: np.ndarray, columns: np.ndarray, num_columns: int
) -> dict[str, pa.Array]:
    """Count the given cells into `SPARSE_COUNTS_SCHEMA` arrays, with one entry per distinct row in ascending order."""
    cells, counts = np.unique(
        np.int64(num_columns) * rows + columns, return_counts=True
    )
    offsets = np.append(find_runs(cells // num_columns)[0], len(cells)).astype(np.int32)
    flat_arrays = {"columns": (cells % num_columns).astype(np.int32), "counts": counts}
    return {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in flat_arrays.items()
    }


def map_keyed_totals(
    partial_counts: DataFrame,
    key: str,
    num_columns: int,
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Sum `SPARSE_COUNTS_SCHEMA` counts by `key` and apply `func` to batches of totals.

    `func` receives a batch of keys with their other columns, and a matrix with one row of totals per key. Each key is
    passed exactly once. Spark sorts by key, so a task holds only two batches regardless of the number of keys.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys = totals = None
        for batch in filter(len, batches):
            row_idx = batch[key].dictionary_encode().indices
            key_starts, _ = find_runs(row_idx.to_numpy())
            matrix = _to_dense(
                [batch.append_column("row", row_idx)], (len(key_starts), num_columns)
            )
            if keys is not None:
                if keys[key][-1] == batch[key][0]:
                    matrix[0] += totals[-1]
                    keys, totals = keys[:-1], totals[:-1]
                yield func(keys, totals)
            keys = batch.drop_columns(["columns", "counts"]).take(key_starts)
            totals = matrix
        if keys is not None:
            yield func(keys, totals)

    return (
        partial_counts.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(aggregate_partition, schema)
    )


def _to_sparse(matrix: np.ndarray) -> pa.RecordBatch:
    rows, columns = (index.astype(np.int32) for index in np.nonzero(matrix))
    row_starts, _ = find_runs(rows)
    offsets = np.append(row_starts, len(rows)).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (columns, matrix[rows, columns])
    )
    return pa.record_batch(
        [rows[row_starts], *list_arrays], names=["row", "columns", "counts"]
    )


def _to_dense(batches: Iterable[pa.RecordBatch], shape: Shape) -> np.ndarray:
    matrix = np.zeros(shape, np.int64)
    for batch in batches:
        starts = np.repeat(
            np.int64(shape[1]) * batch["row"].to_numpy(),
            batch["columns"].value_lengths().to_numpy(),
        )
        np.add.at(
            matrix.ravel(),
            starts + batch["columns"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy(),
        )
    return matrix
