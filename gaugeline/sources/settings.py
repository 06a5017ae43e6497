"""Per-sensor-type settings for the mean and event jobs."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import SparkSession

from gaugeline.sources.tables import read_config_rows

# Used by EventSetting.with_defaults() to fill in unset fields.
DEFAULT_COOLDOWN_MS = 300_000
CRITICAL_FACTOR = 1.5


@dataclass(frozen=True)
class MeanSetting:
    """Mean job settings for one sensor type. Covers the machines in ``label_list``, or all if ``all_labels`` is set.

    The window and topic postfix apply only if the job opts in to them. ``input_topic`` defaults to the
    sensor type, and the schema ``subject`` defaults to the topic name.
    """

    sensor_type: str
    label_list: Sequence[str | None] = ()
    enabled: bool = True
    window_seconds: int = 120
    topic_postfix: str = "-mean"
    debug_enabled: bool = False
    all_labels: bool = False
    input_topic: str | None = None
    subject: str | None = None

    @property
    def labels(self) -> list[str]:
        """The distinct, non-null labels to average, in sorted order."""
        return sorted({label for label in self.label_list if label is not None})

    def problems(self) -> Iterator[str]:
        yield from _missing_field_errors(
            self,
            "sensor_type",
            "enabled",
            "label_list",
            "window_seconds",
            "topic_postfix",
        )
        if isinstance(self.label_list, str):
            yield "label_list must be a list"


@dataclass(frozen=True)
class EventSetting:
    """Event job settings for one sensor type.

    An alarm level without a threshold never fires. Without a cooldown, no events are suppressed.
    """

    sensor_type: str
    threshold: float
    warning_threshold: float | None = None
    critical_threshold: float | None = None
    cooldown_ms: int | None = None
    enabled: bool = True
    debug_enabled: bool = False
    input_topic: str | None = None
    subject: str | None = None

    @property
    def levels(self) -> dict[str, float]:
        """The configured alarm thresholds, keyed by field name."""
        thresholds = {
            "warning_threshold": self.warning_threshold,
            "critical_threshold": self.critical_threshold,
        }
        return {name: level for name, level in thresholds.items() if level is not None}

    @property
    def cooldown_seconds(self) -> int | None:
        """The cooldown rounded up to whole seconds."""
        return None if self.cooldown_ms is None else -(-self.cooldown_ms // 1000)

    def with_defaults(self, cooldown_ms: int = DEFAULT_COOLDOWN_MS) -> Self:
        """Derive missing alarm thresholds from the base threshold and fill in a missing cooldown."""
        defaults = {
            "warning_threshold": self.threshold,
            "critical_threshold": CRITICAL_FACTOR * self.threshold,
            "cooldown_ms": cooldown_ms,
        }
        return replace(
            self,
            **{
                name: value
                for name, value in defaults.items()
                if getattr(self, name) is None
            },
        )

    def with_legacy_cooldown(self) -> Self:
        """Interpret ``cooldown_ms`` as seconds, matching legacy deployments that compared it with epoch seconds."""
        return (
            self
            if self.cooldown_ms is None
            else replace(self, cooldown_ms=self.cooldown_ms * 1000)
        )

    def scaled(self, percent: int) -> Self:
        """Return a copy with both alarm thresholds scaled to ``percent`` percent, rounded to six decimals."""
        return replace(
            self,
            **{
                name: round(level * percent / 100, 6)
                for name, level in self.levels.items()
            },
        )

    def problems(self) -> Iterator[str]:
        yield from _missing_field_errors(self, "sensor_type", "enabled", "threshold")
        for name in (
            "threshold",
            "warning_threshold",
            "critical_threshold",
            "cooldown_ms",
        ):
            value = getattr(self, name)
            if value is not None and (
                not isinstance(value, int | float) or math.isnan(value)
            ):
                yield f"{name} is not a number"


def _missing_field_errors(
    setting: MeanSetting | EventSetting, *field_names: str
) -> Iterator[str]:
    return (
        f"{name} is missing" for name in field_names if getattr(setting, name) is None
    )


def enabled[Setting: (MeanSetting, EventSetting)](
    settings: Sequence[Setting],
) -> dict[str, Setting]:
    """Return the enabled settings, keyed by sensor type."""
    return {setting.sensor_type: setting for setting in settings if setting.enabled}


def get_debug_sensor_types(
    settings: Sequence[MeanSetting] | Sequence[EventSetting],
) -> list[str]:
    """Return the enabled sensor types whose results are also printed for debugging."""
    return [
        sensor_type
        for sensor_type, setting in enabled(settings).items()
        if setting.debug_enabled
    ]


def find_settings_errors(
    settings: Sequence[MeanSetting] | Sequence[EventSetting],
) -> Iterator[str]:
    """Yield an error message for each duplicate sensor type and each missing or invalid field."""
    for sensor_type, count in Counter(
        setting.sensor_type for setting in settings
    ).items():
        if count > 1:
            yield f"{sensor_type}: configured {count} times"
    for setting in settings:
        yield from (f"{setting.sensor_type}: {error}" for error in setting.problems())


def read_mean_settings(spark: SparkSession, data_dir: str) -> list[MeanSetting]:
    """Read all settings from the ``mean_settings`` table, including disabled ones."""
    return [
        MeanSetting(**row.asDict())
        for row in read_config_rows(spark, data_dir, "mean_settings")
    ]


def read_event_settings(spark: SparkSession, data_dir: str) -> list[EventSetting]:
    """Read all settings from the ``event_settings`` table, including disabled ones."""
    return [
        EventSetting(**row.asDict())
        for row in read_config_rows(spark, data_dir, "event_settings")
    ]
