"""Configuration lookups as literal expressions, avoiding a join or a broadcast."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, map_from_arrays

from gaugeline.functions.values import as_column


def nested_literal(value: list, data_type: str) -> Column:
    """Build a nested literal. It is sent to the JVM as a single JSON string, which the optimizer parses once."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def lookup(
    key: Column | str,
    mapping: Mapping[str, object] | Mapping[int, object],
    data_type: str,
) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is missing."""
    if not mapping:
        return lit(None).cast(data_type)
    key_type = "long" if isinstance(next(iter(mapping)), int) else "string"
    keys = nested_literal(list(mapping), f"array<{key_type}>")
    values = nested_literal(list(mapping.values()), f"array<{data_type}>")
    return map_from_arrays(keys, values)[as_column(key)]
