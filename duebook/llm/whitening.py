"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

The covariance matrix is never materialized. Each task centres its vectors and multiplies them by a few trial vectors,
and a shuffle sums the partial products. Jacobi-Davidson finds the components from these products alone, so the data
collected to the driver scales with the dimension and the number of components, not with the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from duebook.llm.arrays import counts_to_bounds, segment_sums
from duebook.llm.frames import flat_map, with_computed_columns
from duebook.llm.jacobi_davidson import largest_eigenpairs, roundoff_tolerance
from duebook.sources.scratch import materialize, scratch_scope

# Approximate number of matrix entries that a task multiplies per chunk.
CHUNK_ENTRIES = 1 << 18

# A component is whitened only if the relative round-off error of its variance is below this tolerance.
VARIANCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted on `count` vectors: unit `components` as columns, descending `variances`, and `total_variance`.

    The mean is `origin + shift`, stored as two terms so that centring keeps its precision for data far from zero.
    """

    count: int
    origin: np.ndarray
    shift: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix."""
        return (vectors - self.origin - self.shift) @ (
            self.components / np.sqrt(self.variances)
        )


def fit_whitening(
    rows: DataFrame, n_components: int = 32, column: str = "embedding"
) -> WhiteningModel:
    """Fit the leading principal components of a column's valid vectors, using the population covariance (divisor n).

    A vector is valid if it is non-null, non-empty, has only finite entries, and has the most common length among such
    vectors (the largest on a tie). Duplicate rows are all counted. Zero-variance directions cannot be whitened and are
    dropped, so empty input or identical vectors yield no components. For equal variances, the orthonormal basis is
    arbitrary. The largest-magnitude entry of each component is positive. Other columns are not read.
    """
    if n_components < 1:
        raise ValueError("whitening needs at least one component")
    with scratch_scope(rows.sparkSession):
        vectors = PackedVectors(rows, column)
        count = vectors.count
        dimension = vectors.dimension
        if not count:
            return WhiteningModel(
                0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
            )
        origin = (
            vectors.total(lambda matrix: matrix.sum(axis=0)[:, None], 1)[:, 0] / count
        )

        def compute_moments(matrix: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [((matrix - origin) ** power).sum(axis=0) for power in (1, 2)]
            )

        shift, second_moments = vectors.total(compute_moments, 2).T / count

        def multiply_by_covariance(trial_vectors: np.ndarray) -> np.ndarray:
            def compute_partial_product(matrix: np.ndarray) -> np.ndarray:
                centred = matrix - origin - shift
                return centred.T @ (centred @ trial_vectors)

            return (
                vectors.total(compute_partial_product, trial_vectors.shape[1]) / count
            )

        variances, eigenvectors, _ = largest_eigenpairs(
            multiply_by_covariance, dimension, n_components
        )
    has_variance = variances * VARIANCE_TOLERANCE > roundoff_tolerance(dimension) * max(
        variances[0], second_moments.max()
    )
    signs = np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(variances))]
    )
    total_variance = float((second_moments - shift**2).sum())
    return WhiteningModel(
        count,
        origin,
        shift,
        (eigenvectors * signs)[:, has_variance],
        variances[has_variance],
        total_variance,
    )


def apply_whitening(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a `whitened` column, which is null where the vector is invalid or does not match the model's dimension.

    Duplicate rows get the same result. An existing `whitened` column is replaced; other columns pass through.
    """
    dimension, n_components = model.components.shape

    def project(vectors: pa.Array) -> list[pa.Array]:
        is_valid, matrix = _select_valid_vectors(vectors, dimension)
        bounds = pa.array(counts_to_bounds(is_valid * n_components), pa.int32())
        return [
            pa.ListArray.from_arrays(
                bounds, model.apply(matrix).ravel(), mask=pa.array(~is_valid)
            )
        ]

    return with_computed_columns(
        rows, project, [column], "whitened array<double>", _rows_per_chunk(dimension)
    )


def identity_error(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    Returns 0 if there is nothing to whiten. On rows outside the training data, this measures distribution drift.
    """
    dimension, n_components = model.components.shape

    def compute_moments(vectors: pa.Array) -> np.ndarray:
        whitened = model.apply(_select_valid_vectors(vectors, dimension)[1])
        augmented = np.column_stack([np.ones(len(whitened)), whitened])
        return augmented.T @ augmented

    gram_matrix = _sum_over_chunks(
        rows.select(column),
        compute_moments,
        n_components + 1,
        _rows_per_chunk(dimension),
    )
    if not (n_components and gram_matrix[:1, :1].any()):
        return 0.0
    mean = gram_matrix[0, 1:] / gram_matrix[0, 0]
    second_moments = gram_matrix[1:, 1:] / gram_matrix[0, 0]
    return float(
        np.abs(second_moments - np.outer(mean, mean) - np.eye(n_components)).max()
    )


class PackedVectors:
    """A column's valid vectors, materialized once as raw bytes so each pass reads them as a matrix without parsing."""

    def __init__(self, rows: DataFrame, column: str):
        vectors_df = rows.select(column)
        self._kind = dtype = np.dtype(
            "<f4" if vectors_df.schema[0].dataType.elementType == FloatType() else "<f8"
        )

        def pack(chunk: pa.Array) -> list:
            lengths, entries = _flatten_finite_vectors(chunk)
            data = entries.astype(dtype)
            lengths = lengths[lengths > 0]
            buffers = [
                None,
                pa.py_buffer(counts_to_bounds(lengths * dtype.itemsize)),
                pa.py_buffer(data),
            ]
            return [
                lengths,
                pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers),
            ]

        packed_df = materialize(
            flat_map(vectors_df, pack, "dimension long, packed binary"), "vectors"
        )
        dimension_counts_df = (
            packed_df.groupBy("dimension")
            .count()
            .orderBy(F.desc("count"), F.desc("dimension"))
        )
        self.dimension, self.count = dimension_counts_df.first() or (0, 0)
        self._packed = packed_df.filter(F.col("dimension") == self.dimension).select(
            "packed"
        )

    def total(
        self, chunk_fn: Callable[[np.ndarray], np.ndarray], n_columns: int
    ) -> np.ndarray:
        """Sum `chunk_fn` over all chunks. It takes a matrix of row vectors and returns one with `n_columns` columns."""
        dtype, dimension = self._kind, self.dimension

        def unpack_and_apply(packed: pa.Array) -> np.ndarray:
            entries = np.frombuffer(
                b"".join(packed.to_numpy(zero_copy_only=False)), dtype
            )
            return chunk_fn(
                entries.astype(np.float64, copy=False).reshape(-1, dimension)
            )

        return _sum_over_chunks(
            self._packed, unpack_and_apply, n_columns, _rows_per_chunk(dimension)
        )


def _sum_over_chunks(
    df: DataFrame,
    chunk_fn: Callable[[pa.Array], np.ndarray],
    n_columns: int,
    chunk_rows: int,
) -> np.ndarray:
    """Sum `chunk_fn` over the chunks of a single-column DataFrame: per partition, then by matrix row in a shuffle."""
    column_names = [f"column_{index}" for index in range(n_columns)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[0][start : start + chunk_rows]
            for batch in batches
            for start in range(0, len(batch), chunk_rows)
        )
        total = sum(map(chunk_fn, chunks))
        if np.ndim(total):
            yield pa.record_batch(
                [np.arange(len(total)), *total.T], ["row", *column_names]
            )

    partial_sums_df = df.mapInArrow(
        sum_partition,
        ", ".join(["row long", *(f"{name} double" for name in column_names)]),
    )
    return np.array(
        sorted(partial_sums_df.groupBy("row").sum(*column_names).collect())
    ).reshape(-1, n_columns + 1)[:, 1:]


def _flatten_finite_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's length (0 if any entry is non-finite) and the concatenated entries of the finite vectors."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    entries = (
        vectors.flatten().cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    )
    is_finite = segment_sums(~np.isfinite(entries), counts_to_bounds(lengths)) == 0
    return lengths * is_finite, entries[np.repeat(is_finite, lengths)]


def _select_valid_vectors(
    vectors: pa.Array, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the valid vectors of length `dimension`, and a matrix with those vectors as rows."""
    lengths, entries = _flatten_finite_vectors(vectors)
    is_valid = (lengths == dimension) & (lengths > 0)
    return is_valid, entries[np.repeat(is_valid, lengths)].reshape(
        is_valid.sum(), dimension
    )


def _rows_per_chunk(dimension: int) -> int:
    return CHUNK_ENTRIES // (dimension + 1) + 1
