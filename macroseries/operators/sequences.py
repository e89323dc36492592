"""Vectorized NumPy kernels over whole series, for recurrences window functions cannot express."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# Takes a matrix of shape (time steps, series), with shorter series padded at the end with NaN.
# Returns one matrix of the same shape per output column.
Kernel = Callable[[np.ndarray], Sequence[np.ndarray]]

_MAX_MATRIX_CELLS = 1_000_000


def pack(
    series: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Collect each series into one row, with `date_col` and `value_col` as arrays sorted by date.

    Requires at most one row per date, so that the date range bounds the array size.
    """
    sorted_points = F.sort_array(F.collect_list(F.struct(date_col, value_col)))
    packed = series.groupBy(*keys).agg(sorted_points.alias("points"))
    return packed.select(*keys, f"points.{date_col}", f"points.{value_col}")


def map_sequences(
    series: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    kernel: Kernel,
    outputs: Sequence[str],
) -> DataFrame:
    """Apply `kernel` and return the key, date, value and `outputs` columns; NaN outputs become null.

    The kernel is vectorized across series. This avoids both a Python loop over rows and the
    per-group overhead of `applyInPandas` on millions of short series.
    """
    input_fields = series.select(*keys, date_col, value_col).schema.fields
    schema = StructType(
        [*input_fields, *(StructField(name, DoubleType()) for name in outputs)]
    )
    return pack(series, keys, date_col, value_col).mapInArrow(
        partial(_apply_kernel, kernel, outputs), schema
    )


def _apply_kernel(
    kernel: Kernel, outputs: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bucket in _bucket_by_length(batch):
            *keys, dates, values = bucket.columns
            lengths = values.value_lengths().to_numpy()
            valid_mask = np.arange(lengths.max()) < lengths[:, None]
            matrix = np.full(valid_mask.T.shape, np.nan)
            matrix.T[valid_mask] = values.flatten().to_numpy()
            series_indices = np.repeat(np.arange(len(bucket)), lengths)
            columns = [
                *(key.take(series_indices) for key in keys),
                dates.flatten(),
                values.flatten(),
            ]
            columns += [
                pa.array(result.T[valid_mask], from_pandas=True)
                for result in kernel(matrix)
            ]
            yield pa.RecordBatch.from_arrays(columns, [*bucket.schema.names, *outputs])


def _bucket_by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Bucket series by length so that each matrix is bounded in size and at most half padding."""
    lengths = batch.columns[-1].value_lengths().to_numpy()
    remaining = np.argsort(-lengths, kind="stable")
    while len(remaining):
        max_length = lengths[remaining[0]]
        candidates = remaining[: max(1, _MAX_MATRIX_CELLS // max_length)]
        bucket_indices = candidates[2 * lengths[candidates] >= max_length]
        yield batch.take(bucket_indices)
        remaining = remaining[len(bucket_indices) :]
