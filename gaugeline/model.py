"""Domain terms and constants shared by all jobs.

A *series* is the readings of one sensor type on one machine, which is identified by its *label*.
A *cycle* is one round of readings from all of a machine's sensors; they share a record key.
"""

SERIES_KEY_COLUMNS = ("sensor_type", "label")

# Sensor types present on every machine. A joined cycle takes its label and timestamp from the first.
MAIN_TYPES = ("pressure", "temperature", "humidity", "vibration")
LEAD_TYPE, *PARTNER_TYPES = MAIN_TYPES

GAS_COMPONENTS = ("h2", "n2", "nh3", "inert")

# Downstream consumers depend on these exact output topic names, including the misspelling.
EVENTS_TOPIC = "events"
PERFORMANCE_TOPIC = "performance"
MEAN_TOPIC_SUFFIX = "Mean"
ENRICHED_TOPIC_SUFFIX = "Augumented"


def field_column(column: str, field: str | None) -> str:
    """Return ``column`` suffixed with ``field`` for a multi-field sensor, or unchanged if ``field`` is None."""
    return column if field is None else f"{column}_{field.replace('.', '_')}"


class ConfigError(ValueError):
    """Raised when a job's settings, schemas or folders are invalid."""
