"""Tiered acuity prediction on Spark: exact lookup, specialist model, general model."""

__version__ = "0.1.0"
