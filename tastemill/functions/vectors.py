"""Vector operations and conversions for Spark columns, Arrow arrays and NumPy matrices.

User-facing tables store vectors as `ARRAY<FLOAT>`. Intermediate training steps use packed
`BINARY`, which Spark can transfer without processing each element.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, arrow_udf, lit, sqrt, transform, when


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product in double precision; null if either vector is null."""

    # Spark interprets array lambdas element by element, which is ten times slower than this UDF.
    @arrow_udf("double")
    def dot_udf(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        both_valid = pc.and_(left_vectors.is_valid(), right_vectors.is_valid())
        products = pa.nulls(len(left_vectors), pa.float64())
        if both_valid.true_count:
            a, b = (
                to_matrix(vectors.filter(both_valid))
                for vectors in (left_vectors, right_vectors)
            )
            products = pc.replace_with_mask(
                products, both_valid, np.vecdot(a, b, dtype=np.float64)
            )
        return products

    return dot_udf(left, right)


def unit_vector(vector: Column | str) -> Column:
    """L2-normalize the vector. A zero vector is returned unchanged."""

    def normalize(squared_norm: Column) -> Column:
        norm = when(squared_norm > 0, sqrt(squared_norm)).otherwise(1.0)
        return transform(vector, lambda value: value / norm)

    return aggregate(
        vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x, normalize
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, packed_dtype: type = np.float64
) -> np.ndarray:
    """View one or more equal-length vectors (lists or packed binary) as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_list(vectors.type):
        return vectors.flatten().to_numpy().reshape(len(vectors), -1)
    _, offsets_buffer, data = vectors.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[vectors.offset :]
    values = np.frombuffer(data[offsets[0] : offsets[len(vectors)]], packed_dtype)
    return values.reshape(len(vectors), -1)


def within_floats(matrix: np.ndarray) -> np.ndarray:
    """Return the matrix, or raise `OverflowError` unless all values are within float32 range."""
    if not (np.abs(matrix) <= np.finfo(np.float32).max).all():
        raise OverflowError(
            "Some ratings are too large to be fitted by 32-bit vectors. "
            "Set them aside first, as quarantine_bad_ratings does."
        )
    return matrix


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to finite `ARRAY<FLOAT>` values."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, within_floats(matrix).astype(np.float32).ravel()
    )


def to_binary_vectors(matrix: np.ndarray, packed_dtype: type = np.float64) -> pa.Array:
    """Pack matrix rows into `BINARY` values, as float64 by default."""
    values = np.ascontiguousarray(matrix, packed_dtype)
    row_type = pa.binary(values.itemsize * matrix.shape[1])
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(values)]
    ).cast(pa.binary())
