"""Vectorized Avro encoding and decoding over Arrow batches.

Spark's ``from_avro`` needs an extra jar and takes one schema per column, while a multi-topic
stream needs one per row. Telemetry messages are nested records of required or nullable scalars,
which Avro serializes sequentially, so a schema can be flattened to a list of fields.
"""

import sys
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These scalar types have the same names in Avro and in Spark SQL.
SCALAR_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
}
_FIXED_WIDTH = {"boolean": "u1", "float": "<f4", "double": "<f8"}
_VARINT_BYTES = {"int": 5, "long": 10}


class Field(NamedTuple):
    """A scalar field of an Avro record.

    ``column`` is the DataFrame column it maps to, or None if the field is ignored.
    ``null_branch`` is the index of null in its union, or None if it is not nullable.
    """

    column: str | None
    kind: str
    null_branch: int | None


Layout = tuple[Field, ...]


def decode_payload(
    payload: Column,
    layout_index: Column,
    layouts: Sequence[Layout],
    columns: Mapping[str, str],
) -> Column:
    """Decode each payload using ``layouts[layout_index]`` into a struct of ``columns`` (name to type).

    The struct's ``complete`` field indicates whether the payload begins with a complete record; if not,
    the other fields are null. Strings are returned as bytes because they may not be valid UTF-8.
    """
    spark_types = {
        name: "binary" if type_name == "string" else type_name
        for name, type_name in columns.items()
    }
    arrow_types = {
        name: SCALAR_TYPES.get(type_name, pa.binary())
        for name, type_name in spark_types.items()
    }

    def decode(payloads: pa.Array, layout_indices: pa.Array) -> pa.Array:
        result_type = pa.struct([("complete", pa.bool_()), *arrow_types.items()])
        return _convert_by_layout(
            layout_indices,
            layouts,
            result_type,
            lambda layout, row_indices: _decode(
                payloads.take(row_indices), layout, arrow_types
            ),
        )

    result_schema = ", ".join(
        f"{name} {type_name}"
        for name, type_name in {"complete": "boolean", **spark_types}.items()
    )
    # Marked nondeterministic so the optimizer does not duplicate the UDF call for a filter on the result.
    return arrow_udf(decode, result_schema).asNondeterministic()(payload, layout_index)


def encode_payload(
    message: Column, layout_index: Column, layouts: Sequence[Layout]
) -> Column:
    """Encode each message struct using ``layouts[layout_index]``."""

    def encode(messages: pa.Array, layout_indices: pa.Array) -> pa.Array:
        return _convert_by_layout(
            layout_indices,
            layouts,
            pa.binary(),
            lambda layout, row_indices: _encode(messages.take(row_indices), layout),
        )

    return arrow_udf(encode, "binary")(message, layout_index)


def _convert_by_layout(layout_indices, layouts, result_type, convert):
    """Group rows by layout, convert each group and return the results in the original row order."""
    layout_indices = layout_indices.fill_null(-1).to_numpy()
    chunks = [pa.nulls(1, result_type)]
    result_indices = np.zeros(len(layout_indices), np.int64)
    for layout_index, layout in enumerate(layouts):
        row_indices = np.flatnonzero(layout_indices == layout_index)
        if len(row_indices):
            result_indices[row_indices] = sum(map(len, chunks)) + np.arange(
                len(row_indices)
            )
            chunks.append(convert(layout, row_indices))
    return pa.concat_arrays(chunks).take(result_indices)


def _byte_ranges(data, starts, ends):
    """Return the slices ``data[start:end]`` as a binary array. Ranges must be ascending and disjoint."""
    bounds = np.column_stack([starts, ends]).astype(np.int32).ravel()
    with_gaps = pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )
    return with_gaps.take(np.arange(0, len(bounds), 2))


class _PayloadReader:
    """Batch reader with one cursor per payload. Each method reads only the rows selected by ``mask``."""

    def __init__(self, payloads):
        payloads = payloads.cast(pa.binary()).fill_null(b"")
        _, offsets, data = payloads.buffers()
        bounds = np.frombuffer(offsets, np.int32, len(payloads) + 1).astype(np.int64)
        self.data = np.pad(np.frombuffer(data or b"", np.uint8), (0, 8))
        self.position, self.end = bounds[:-1], bounds[1:]
        self.intact = np.ones(len(payloads), bool)

    def advance(self, size, mask):
        self.intact &= ~mask | ((size >= 0) & (size <= self.end - self.position))
        start, self.position = self.position, self.position + np.where(
            mask & self.intact, size, 0
        )
        return start

    def varint(self, avro_type, mask):
        zigzag = np.zeros(len(mask), np.uint64)
        for byte_index in range(_VARINT_BYTES[avro_type]):
            byte = self.data[self.advance(1, mask)] * (mask & self.intact)
            zigzag |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * byte_index)
            mask = byte > 0x7F
            if not mask.any():
                break
        self.intact &= ~mask
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag.view(np.int64) & 1)

    def scalar(self, avro_type, mask):
        if avro_type in _VARINT_BYTES:
            return pa.array(self.varint(avro_type, mask))
        if avro_type == "string":
            start = self.advance(self.varint("long", mask), mask)
            return _byte_ranges(self.data, start, self.position)
        dtype = np.dtype(_FIXED_WIDTH[avro_type])
        start = self.advance(dtype.itemsize, mask)
        return pa.array(
            self.data[start[:, None] + np.arange(dtype.itemsize)].view(dtype).ravel()
        )


def _decode(payloads, layout, arrow_types):
    reader = _PayloadReader(payloads)
    decoded_fields = {}
    for field in layout:
        not_null = np.ones(len(payloads), bool)
        if field.null_branch is not None:
            branch = reader.varint("int", not_null)
            reader.intact &= (branch == 0) | (branch == 1)
            not_null = branch != field.null_branch
        decoded_fields[field.column] = reader.scalar(field.kind, not_null), not_null
    columns = [pa.array(reader.intact)]
    for name, column_type in arrow_types.items():
        values, not_null = decoded_fields.get(
            name, (pa.nulls(len(payloads), column_type), False)
        )
        columns.append(
            pc.if_else(not_null & reader.intact, values, None).cast(
                column_type, safe=False
            )
        )
    return pa.StructArray.from_arrays(columns, ["complete", *arrow_types])


def _encode_varints(numbers):
    numbers = numbers.astype(np.int64)
    zigzag = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    width = max(1, -(-int(zigzag.max()).bit_length() // 7))
    shifted = zigzag[:, None] >> np.arange(0, 7 * width, 7, dtype=np.uint64)
    continuation_bits = shifted > 0x7F
    encoded = (shifted.astype(np.uint8) & 0x7F) | (
        continuation_bits.view(np.uint8) << 7
    )
    starts = np.arange(len(numbers)) * width
    return _byte_ranges(
        encoded.ravel(), starts, starts + 1 + continuation_bits.sum(axis=1)
    )


def _encode_scalars(avro_type, values):
    if avro_type in _VARINT_BYTES:
        return _encode_varints(
            values.cast(SCALAR_TYPES[avro_type]).fill_null(0).to_numpy()
        )
    if avro_type == "string":
        text = values.cast(pa.binary()).fill_null(b"")
        return pc.binary_join_element_wise(
            _encode_varints(pc.binary_length(text).to_numpy()), text, b""
        )
    numbers = values.cast(pa.float64()).fill_null(0).to_numpy()
    encoded = np.where(np.isnan(numbers), np.nan, numbers).astype(
        _FIXED_WIDTH[avro_type]
    )
    starts = np.arange(len(encoded)) * encoded.itemsize
    return _byte_ranges(encoded.view(np.uint8), starts, starts + encoded.itemsize)


def _encode(messages, layout):
    encoded_parts = []
    for field in layout:
        values = (
            messages.field(field.column) if field.column else pa.nulls(len(messages))
        )
        is_null = values.is_null().to_numpy(zero_copy_only=False)
        if field.null_branch is not None:
            encoded_parts.append(
                _encode_varints(
                    np.where(is_null, field.null_branch, 1 - field.null_branch)
                )
            )
        elif is_null.any():
            raise ValueError(f"{field.column} is null, which its schema does not allow")
        encoded_parts.append(
            pc.if_else(is_null, b"", _encode_scalars(field.kind, values))
        )
    return pc.binary_join_element_wise(*encoded_parts, b"")
