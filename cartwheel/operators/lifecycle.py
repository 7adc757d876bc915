"""Order lifecycle rules: which status may follow which, and how long each step takes.

``final`` and ``refunded`` are terminal. The hour bounds are the extremes a
step may take; ``min_wait_days`` is the shortest wait, in whole days, before a
status can move on. The rules are a small DataFrame a caller can replace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TERMINAL_STATUSES = ("final", "refunded")

# Allowed steps: (from status, to status, shortest hours, longest hours).
# "new" stands for an order with no status event yet.
LIFECYCLE_STEPS = [
    ("new", "placed", 0.0, 0.0),
    ("placed", "processing", 1.0, 36.0),
    ("processing", "cancelled", 25.0, 104.0),
    ("processing", "shipped", 24.0, 108.0),
    ("cancelled", "refunded", 25.0, 80.0),
    ("shipped", "delivered", 50.0, 130.0),
    ("delivered", "returned", 49.0, 732.0),
    ("delivered", "final", 336.0, 336.0),
    ("returned", "refunded", 25.0, 80.0),
]

# Shortest wait in whole days before any next step, per current status.
MIN_WAIT_DAYS = {
    "new": 0,
    "placed": 0,
    "processing": 1,
    "cancelled": 1,
    "shipped": 2,
    "delivered": 2,
    "returned": 1,
}

# Days after delivery at which an order without a return becomes final.
FINAL_AFTER_DAYS = 14


def lifecycle_rules(spark: SparkSession) -> DataFrame:
    """The allowed steps as a DataFrame (previous_status, status, min_hours, max_hours)."""
    return spark.createDataFrame(
        LIFECYCLE_STEPS, "previous_status string, status string, min_hours double, max_hours double"
    )


def min_wait_days(status: Column) -> Column:
    """Shortest wait in days for ``status``; NULL for statuses with no next step."""
    pairs = []
    for name, days in MIN_WAIT_DAYS.items():
        pairs += [F.lit(name), F.lit(days)]
    return F.create_map(*pairs)[status]
