"""Wire format of topic values: a zero magic byte, a big-endian schema id, then the payload."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    length,
    lit,
    lpad,
    shiftleft,
    shiftright,
    substr,
    substring,
    unhex,
    when,
)

from gaugeline.functions.values import as_column

MAGIC = b"\x00"
HEADER_BYTES = 5


def frame_error(value: Column | str) -> Column:
    """Return the error code for an invalid frame, or null for a valid one."""
    value = as_column(value)
    return (
        when(value.isNull(), "no_value")
        .when(length(value) < HEADER_BYTES, "short_header")
        .when(substring(value, 1, 1) != lit(MAGIC), "bad_magic")
    )


def frame_schema_id(value: Column | str) -> Column:
    """Extract the signed schema id from a frame's header."""
    unsigned = conv(F.hex(substring(value, 2, 4)), 16, 10).cast("long")
    return shiftright(shiftleft(unsigned, 32), 32)


def frame_payload(value: Column | str) -> Column:
    """Extract the payload that follows the header."""
    return substr(value, lit(HEADER_BYTES + 1))


def build_frame(schema_id: Column, payload: Column) -> Column:
    """Prepend the header to an encoded payload."""
    schema_id_bytes = unhex(
        lpad(F.hex(schema_id.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return concat(lit(MAGIC), schema_id_bytes, payload)
