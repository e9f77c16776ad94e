"""Severity label classification used by the dashboards.

Labels are free text, so the dashboards test substrings of the upper-cased
label. Two weightings exist and both are kept: the queue weight (load of a
work queue) and the mix weight (severity mix and department load).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _upper_label(label: str | Column) -> Column:
    c = F.col(label) if isinstance(label, str) else label
    return F.upper(F.coalesce(c, F.lit("")))


def bucket(label: str | Column = "severity_label") -> Column:
    """HIGH, LOW, MEDIUM or OTHER from substrings of the upper-cased label."""
    u = _upper_label(label)
    return (
        F.when(u.contains("HIGH"), "HIGH")
        .when(u.contains("LOW"), "LOW")
        .when(u.contains("MED"), "MEDIUM")
        .otherwise("OTHER")
    )


def is_high(label: str | Column = "severity_label") -> Column:
    """The upper-cased label contains HIGH."""
    return _upper_label(label).contains("HIGH")


def queue_weight(label: str | Column = "severity_label") -> Column:
    """3 for a HIGH label, 1 for a LOW one, else 2."""
    u = _upper_label(label)
    return F.when(u.contains("HIGH"), 3).when(u.contains("LOW"), 1).otherwise(2)


def mix_weight(label: str | Column = "severity_label") -> Column:
    """3 for bucket HIGH, 2 for MEDIUM, else 1."""
    b = bucket(label)
    return F.when(b == "HIGH", 3).when(b == "MEDIUM", 2).otherwise(1)


def display_level(label: str | Column = "severity_label") -> Column:
    """'Low' or 'High' only for exactly those labels, else 'Medium'."""
    c = F.col(label) if isinstance(label, str) else label
    return F.when(c == "Low", "Low").when(c == "High", "High").otherwise("Medium")
