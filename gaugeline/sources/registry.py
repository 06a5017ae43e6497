"""Topic message schemas, loaded from a schema registry export."""

import json
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

from gaugeline.functions.avro import SCALAR_TYPES, Field, Layout
from gaugeline.model import ConfigError
from gaugeline.sources.tables import read_config_rows

SUBJECT_SUFFIX = "-value"

# A message format maps each field's path in the nested record to a column and its type.
# The "*" wildcard matches the field named after the sensor type.
MessageFormat = Mapping[str, tuple[str, str]]


@dataclass(frozen=True)
class SchemaVersion:
    """A schema registry entry. ``schema_no`` is the schema ID stored in the frame header."""

    schema_no: int
    subject: str
    version_no: int
    schema_text: str

    @property
    def topic(self) -> str:
        return self.subject.removesuffix(SUBJECT_SUFFIX)

    @property
    def is_supported(self) -> bool:
        """Whether payloads with this schema can be decoded and encoded."""
        try:
            self.scalars()
        except ConfigError:
            return False
        return True

    def scalars(self) -> list[tuple[str, str, int | None]]:
        """Return each scalar field's path, type and null branch index, in wire order.

        Raises ``ConfigError`` if the schema is unsupported.
        """
        try:
            return list(_iter_scalar_fields(json.loads(self.schema_text), ()))
        except (KeyError, TypeError, ValueError) as error:
            raise ConfigError(
                f"cannot use version {self.version_no} of {self.subject}: {error}"
            ) from error

    def layout(self, message_format: MessageFormat) -> Layout:
        """Map each scalar field to the first unmapped column with a matching path pattern and compatible type."""
        fields = []
        for path, avro_type, null_branch in self.scalars():
            mapped_columns = {field.column for field in fields}
            matching_columns = (
                column
                for pattern, (column, column_type) in message_format.items()
                if column not in mapped_columns
                and fnmatchcase(path, pattern)
                and (avro_type == "string") == (column_type == "string")
            )
            fields.append(Field(next(matching_columns, None), avro_type, null_branch))
        return tuple(fields)


def _iter_scalar_fields(
    schema, path: tuple[str, ...], null_branch: int | None = None
) -> Iterator[tuple[str, str, int | None]]:
    match schema:
        case {"type": "record", "fields": fields} if null_branch is None:
            for field in fields:
                yield from _iter_scalar_fields(field["type"], (*path, field["name"]))
        case ["null", non_null_schema] | [non_null_schema, "null"] if (
            null_branch is None
        ):
            yield from _iter_scalar_fields(non_null_schema, path, schema.index("null"))
        case {"type": str(avro_type)} | str(avro_type) if avro_type in SCALAR_TYPES:
            yield ".".join(path), avro_type, null_branch
        case _:
            raise ValueError(
                f"field '{'.'.join(path)}' is neither a record nor a plain or nullable scalar"
            )


class SchemaRegistry:
    """All schema versions for each topic. A topic's subject is ``<topic>-value`` unless overridden in ``subjects``."""

    def __init__(
        self,
        versions: Iterable[SchemaVersion],
        subjects: Mapping[str, str] | None = None,
    ):
        self._versions = sorted(
            versions, key=lambda version: (version.subject, version.version_no)
        )
        default_subjects = {
            version.topic: version.subject
            for version in self._versions
            if version.subject.endswith(SUBJECT_SUFFIX)
        }
        self._subjects = default_subjects | dict(subjects or {})
        active_subjects = set(self._subjects.values())
        self.by_number = {
            version.schema_no: version
            for version in self._versions
            if version.subject in active_subjects
        }
        latest_by_subject = {version.subject: version for version in self._versions}
        self._newest = {
            topic: latest_by_subject[subject]
            for topic, subject in self._subjects.items()
            if subject in latest_by_subject
        }

    def with_subjects(self, subjects: Mapping[str, str]) -> "SchemaRegistry":
        """Return a copy of the registry with the given topic-to-subject overrides."""
        return SchemaRegistry(self._versions, self._subjects | dict(subjects))

    def newest(self, topics: Iterable[str] | None = None) -> dict[str, SchemaVersion]:
        """Return the latest schema version for each of ``topics``, or for all topics by default.

        If ``topics`` is given, unregistered topics are skipped and unsupported schemas raise ``ConfigError``.
        """
        if topics is None:
            return dict(self._newest)
        latest_by_topic = {
            topic: self._newest[topic] for topic in topics if topic in self._newest
        }
        for version in latest_by_topic.values():
            version.scalars()
        return latest_by_topic

    def require(self, topics: Iterable[str]) -> dict[str, SchemaVersion]:
        """Like :meth:`newest`, but raise ``ConfigError`` if any topic is unregistered."""
        topics = list(topics)
        if missing := [topic for topic in topics if topic not in self._newest]:
            raise ConfigError(f"no schema is registered for {', '.join(missing)}")
        return self.newest(topics)


def read_registry(spark: SparkSession, data_dir: str) -> SchemaRegistry:
    """Load the schema registry export from the ``schema_versions`` table."""
    return SchemaRegistry(
        SchemaVersion(**row.asDict())
        for row in read_config_rows(spark, data_dir, "schema_versions")
    )
