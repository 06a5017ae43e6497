"""Spark ML models trained on inspections and readings."""
