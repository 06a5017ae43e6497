"""Application configuration: a TOML file of options and paths, plus the settings tables.

Each TOML section maps to a dataclass below, and each key to one of its fields.
"""

import tomllib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, fields, is_dataclass
from types import UnionType
from typing import Any, get_args, get_origin

from gaugeline.model import EVENTS_TOPIC, MAIN_TYPES, PERFORMANCE_TOPIC, ConfigError
from gaugeline.sources.settings import DEFAULT_COOLDOWN_MS, EventSetting, MeanSetting

_NONZERO_KEYS = ("mean.window_seconds", "mean.step_seconds", "archive.part_seconds")


@dataclass(frozen=True)
class KafkaConfig:
    """``names`` maps logical topic names to broker topic names; ``options`` are passed to the connector."""

    bootstrap_servers: str
    names: dict[str, str] = field(default_factory=dict)
    options: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class MeanConfig:
    """``sensors`` overrides the ``mean_settings`` table. ``own_windows`` enables a window length per sensor type."""

    enabled: bool = True
    window_seconds: int = 120
    step_seconds: int = 60
    lateness_seconds: int = 60
    own_windows: bool = False
    topic_per_label: bool = False
    sensors: list[MeanSetting] | None = None


@dataclass(frozen=True)
class EventsConfig:
    """``sensors`` overrides the ``event_settings`` table. ``fill_defaults`` fills in missing thresholds."""

    enabled: bool = True
    result_topic: str = EVENTS_TOPIC
    fill_defaults: bool = False
    default_cooldown_ms: int = DEFAULT_COOLDOWN_MS
    legacy_units: bool = False
    drop_late: bool = False
    lateness_seconds: int = 60
    idle_seconds: int | None = None
    idle_by_wall_clock: bool = False
    sensors: list[EventSetting] | None = None


@dataclass(frozen=True)
class EquipmentConfig:
    """``model_path`` is a saved pipeline or a directory of numbered versions, in which case the latest is used.

    ``topics`` and ``subjects`` override the default input topic and schema subject per main sensor type.
    """

    enabled: bool = True
    model_path: str | None = None
    within_seconds: int | None = None
    lateness_seconds: int = 180
    topics: dict[str, str] = field(default_factory=dict)
    subjects: dict[str, str] = field(default_factory=dict)
    debug_enabled: bool = False


@dataclass(frozen=True)
class ReactionConfig:
    """Gas samples within ``window_ms`` of each other are joined, with ``lateness_seconds`` of allowed lateness.

    Samples are read from the two topics if set (which may share a schema ``subject``), else from the reactor tables.
    """

    enabled: bool = False
    inlet_topic: str | None = None
    outlet_topic: str | None = None
    subject: str | None = None
    result_topic: str = PERFORMANCE_TOPIC
    window_ms: int = 30_000
    lateness_seconds: int = 172_800
    debug_enabled: bool = False


@dataclass(frozen=True)
class ArchiveConfig:
    """``part_seconds`` is the time span of one partition. It must not change for the lifetime of the archive."""

    enabled: bool = False
    topics: Sequence[str] = MAIN_TYPES
    part_seconds: int = 3600
    interval_seconds: float = 3600.0


@dataclass(frozen=True)
class RetrainingConfig:
    """Models are saved to ``equipment.model_path`` and evaluated on the latest ``held_out_share`` of inspections."""

    enabled: bool = False
    held_out_share: float = 0.2
    interval_seconds: float = 86_400.0


@dataclass(frozen=True)
class AppConfig:
    """``data_dir`` holds the tables; ``work_dir`` holds checkpoints, bad records and file-backed topics.

    Without ``kafka``, the jobs read the ``topic_records`` table, ``max_files_per_batch`` files at a time,
    and write to directories. Without ``interval_seconds``, they process the available data and stop. With it,
    they keep running; archiving and retraining use their own trigger intervals because their batches are expensive.
    On its first start, a job skips existing topic records unless ``start_at_latest`` is disabled.
    """

    data_dir: str
    work_dir: str
    interval_seconds: float | None = None
    start_at_latest: bool = True
    max_files_per_batch: int | None = None
    kafka: KafkaConfig | None = None
    mean: MeanConfig = MeanConfig()
    events: EventsConfig = EventsConfig()
    equipment: EquipmentConfig = field(default_factory=EquipmentConfig)
    reaction: ReactionConfig = ReactionConfig()
    archive: ArchiveConfig = ArchiveConfig()
    retraining: RetrainingConfig = RetrainingConfig()

    def problems(self) -> Iterator[str]:
        sections = {"": self} | {
            f"{name}.": section
            for name, section in vars(self).items()
            if is_dataclass(section)
        }
        for prefix, section in sections.items():
            for name, value in vars(section).items():
                if (
                    name.endswith(("_seconds", "window_ms"))
                    and value is not None
                    and value < 0
                ):
                    yield f"{prefix}{name} is negative"
                if prefix + name in _NONZERO_KEYS and value == 0:
                    yield f"{prefix}{name} is zero"
        gas_topics = self.reaction.inlet_topic, self.reaction.outlet_topic
        if (
            self.reaction.enabled
            and (self.kafka or any(gas_topics))
            and not all(gas_topics)
        ):
            yield "reaction needs both an inlet_topic and an outlet_topic"
        if unknown_types := sorted(
            {*self.equipment.topics, *self.equipment.subjects} - set(MAIN_TYPES)
        ):
            yield f"equipment does not read {', '.join(unknown_types)}"
        if not 0 < self.retraining.held_out_share < 1:
            yield "retraining.held_out_share must lie between 0 and 1"
        if (
            self.equipment.enabled or self.retraining.enabled
        ) and not self.equipment.model_path:
            yield "equipment.model_path is missing"


def load_config(path: str) -> AppConfig:
    """Load a TOML config file, raising ``ConfigError`` for an unknown key or a value of the wrong type."""
    try:
        with open(path, "rb") as file:
            return _convert_value(AppConfig, tomllib.load(file), "config")
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise ConfigError(f"cannot read {path}: {error}") from error


def _convert_value(expected_type: Any, value: Any, key_path: str) -> Any:
    if isinstance(expected_type, UnionType):
        expected_type = get_args(expected_type)[0]
    if is_dataclass(expected_type) and isinstance(value, Mapping):
        field_types = {entry.name: entry.type for entry in fields(expected_type)}
        if unknown_keys := sorted(value.keys() - field_types.keys()):
            raise ConfigError(f"{key_path} has no key {', '.join(unknown_keys)}")
        try:
            return expected_type(
                **{
                    name: _convert_value(field_types[name], item, f"{key_path}.{name}")
                    for name, item in value.items()
                }
            )
        except TypeError as error:
            raise ConfigError(f"{key_path} is incomplete: {error}") from error
    if expected_type is float and type(value) is int:
        return float(value)
    if not isinstance(value, get_origin(expected_type) or expected_type) or (
        isinstance(value, bool) and expected_type is not bool
    ):
        raise ConfigError(f"{key_path} has the wrong type: {value!r}")
    if isinstance(value, list):
        return [
            _convert_value(get_args(expected_type)[0], item, key_path) for item in value
        ]
    return value
