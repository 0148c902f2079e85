"""In-memory weight tensors and their table format, with one ``(tensor, row_id, weights)`` row per tensor row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sentinel for a null id in an integer array. It never matches a tensor row.
NO_ID = np.iinfo(np.int64).min
# A table with this column may hold multiple versions of a row; the highest version is the current one.
VERSION_COLUMN = "merge_no"

# Moments are only read within tasks. Storing them as binary lets Spark copy them without encoding each element.
TABLE_SCHEMA = pa.schema(
    {
        "tensor": pa.string(),
        "row_id": pa.int64(),
        "weights": pa.list_(pa.float32()),
        "moments": pa.binary(),
    }
)
# Legacy checkpoint schema. A run that resumes from such a checkpoint keeps using it.
UNPACKED_SCHEMA = TABLE_SCHEMA.set(3, pa.field("moments", pa.list_(pa.float32())))


@dataclass
class Tensor:
    """A weight matrix with rows sorted by id. ``moments`` holds per-row optimizer state and may have zero columns."""

    ids: np.ndarray
    weights: np.ndarray
    moments: np.ndarray

    @classmethod
    def of(cls, weights: np.ndarray, ids: np.ndarray | None = None) -> Tensor:
        """Create a tensor without optimizer state. Rows are numbered from 0 unless ``ids`` are given."""
        weights = np.atleast_2d(np.array(weights, np.float32))
        return cls(
            np.arange(len(weights)) if ids is None else ids,
            weights,
            np.empty((len(weights), 0), np.float32),
        )

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row position of each id and a boolean mask of the ids that were found."""
        if not len(self.ids):
            return np.zeros(ids.shape, np.intp), np.zeros(ids.shape, bool)
        positions = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return positions, self.ids[positions] == ids

    def take(self, indexer: np.ndarray) -> Tensor:
        return Tensor(self.ids[indexer], self.weights[indexer], self.moments[indexer])

    @classmethod
    def united(cls, parts: Sequence[Tensor]) -> Tensor:
        """Concatenate parts of one tensor, sorted by id. Optimizer state is zero-filled for parts that lack it."""
        if len(parts) == 1:
            return parts[0]
        width = max(part.moments.shape[1] for part in parts)
        moments = [
            (
                part.moments
                if part.moments.size
                else np.zeros((len(part.ids), width), "f4")
            )
            for part in parts
        ]
        ids = np.concatenate([part.ids for part in parts])
        weights = np.vstack([part.weights for part in parts])
        return cls(ids, weights, np.vstack(moments)).take(
            np.argsort(ids, kind="stable")
        )


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column to a vector, or equal-length lists to a matrix. Nulls become NO_ID or 0.0."""
    if not pa.types.is_list(column.type):
        is_integer = pa.types.is_integer(column.type)
        return np.asarray(
            column.cast(pa.int64()).fill_null(NO_ID)
            if is_integer
            else column.fill_null(0.0)
        )
    lengths = pc.unique(pc.list_value_length(column)).to_pylist() or [0]
    if len(lengths) > 1 or lengths == [None]:
        raise ValueError(
            f"expected lists of one length, but found the lengths {lengths[:5]}"
        )
    return to_numpy(pc.list_flatten(column)).reshape(len(column), lengths[0])


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a vector to a numeric Arrow array, or a matrix to a list array."""
    if values.ndim == 1:
        return pa.array(values)
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
    )


def tensors_from_table(table: pa.Table) -> dict[str, Tensor]:
    """Build tensors from weight table rows, which may be in any order.

    Versioned tables are deduplicated to the latest row per id. Otherwise, rows with the same id keep their order.
    """
    tensors = {}
    for name in pc.unique(table["tensor"]).to_pylist():
        rows = table.filter(pc.equal(table["tensor"], name))
        tensor = Tensor(
            to_numpy(rows["row_id"]), to_numpy(rows["weights"]), _moments(rows)
        )
        if VERSION_COLUMN in rows.schema.names:
            latest_first = np.argsort(-to_numpy(rows[VERSION_COLUMN]))
            tensors[name] = tensor.take(
                latest_first[np.unique(tensor.ids[latest_first], return_index=True)[1]]
            )
        else:
            tensors[name] = tensor.take(np.argsort(tensor.ids, kind="stable"))
    return tensors


def table_from_tensors(
    tensors: Mapping[str, Tensor], schema: pa.Schema = TABLE_SCHEMA
) -> pa.Table:
    """Convert tensors to an Arrow weight table. The inverse of :func:`tensors_from_table`."""
    encode = _serialize_matrix if schema == TABLE_SCHEMA else to_arrow
    batches = [
        pa.record_batch(
            [
                pa.repeat(name, len(tensor.ids)),
                to_arrow(tensor.ids),
                to_arrow(tensor.weights),
                encode(tensor.moments),
            ],
            schema=schema,
        )
        for name, tensor in tensors.items()
    ]
    return pa.concat_tables(
        [schema.empty_table(), pa.Table.from_batches(batches, schema)]
    ).combine_chunks()


def _moments(rows: pa.Table) -> np.ndarray:
    """Decode the optimizer state, zero-filling warm-started rows that training has not updated yet."""
    if "moments" not in rows.schema.names:
        return np.empty((len(rows), 0), np.float32)
    column = rows["moments"]
    get_length, decode = (
        (pc.list_value_length, to_numpy)
        if pa.types.is_list(column.type)
        else (pc.binary_length, _deserialize_matrix)
    )
    has_moments = to_numpy(get_length(column)) > 0
    decoded = decode(column.filter(has_moments))
    moments = np.zeros((len(rows), decoded.shape[1]), np.float32)
    moments[has_moments] = decoded
    return moments


def _serialize_matrix(matrix: np.ndarray) -> pa.Array:
    """Serialize each row as little-endian float32 bytes."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int64) * (4 * matrix.shape[1])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(matrix, "<f4").ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), buffers).cast(
        pa.binary()
    )


def _deserialize_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if not len(column):
        return np.empty((0, 0), np.float32)
    return np.frombuffer(
        b"".join(column.to_numpy(zero_copy_only=False)), "<f4"
    ).reshape(len(column), -1)
