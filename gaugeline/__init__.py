"""Plant sensor telemetry on Spark: means, alarms, equipment state and reaction performance."""

__version__ = "0.1.0"
