"""DataFrame size estimates for broadcast, repartitioning and sampling decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from lakeladder.functions.names import named
from lakeladder.session import materialize, shuffle_partitions

# The broadcast threshold is meant for compressed files, which may expand by this factor in memory.
_TYPICAL_COMPRESSION_RATIO = 8
_FIELD_BYTES = 16
_FIXED_WIDTH_TYPES = BooleanType | DateType | NumericType | TimestampType

_COSTLY_BYTES_PER_TASK = 64 * 1024
_SAMPLE_BYTES = 32 * 1024**2
_MIN_SAMPLE_SHARE = 0.01


def estimate_fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimated_bytes(rows) <= broadcast_threshold(rows.sparkSession)


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether both the estimated and the measured size are small enough to broadcast.

    Spark's estimate uses file sizes, so it misses exploded arrays and highly compressed duplicates.
    """
    if not estimate_fits_broadcast(rows):
        return False
    total_bytes = rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0
    return total_bytes <= _TYPICAL_COMPRESSION_RATIO * broadcast_threshold(
        rows.sparkSession
    )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    variable_width_cols = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    concatenated = F.concat_ws(
        "", *(named(name).cast("string") for name in variable_width_cols)
    )
    return F.octet_length(concatenated) + _FIELD_BYTES * len(rows.columns)


def with_size_estimate(rows: DataFrame) -> DataFrame:
    """Materialize aggregated rows so Spark estimates their size instead of using their input's.

    Rows whose estimate already fits the broadcast threshold are returned unchanged.
    """
    return rows if estimate_fits_broadcast(rows) else materialize(rows)


def repartition_for_compute(rows: DataFrame) -> DataFrame:
    """Increase parallelism for rows that take far longer to process than their size suggests."""
    target_partitions = _estimated_bytes(rows) // _COSTLY_BYTES_PER_TASK + 1
    return rows.repartition(
        min(target_partitions, shuffle_partitions(rows.sparkSession))
    )


def skew_sample(rows: DataFrame) -> DataFrame:
    """Sample enough rows to detect hot keys. The sample may affect execution, but never results."""
    fraction = _SAMPLE_BYTES / max(_estimated_bytes(rows), 1)
    return (
        rows if fraction >= 1 else rows.sample(max(fraction, _MIN_SAMPLE_SHARE), seed=0)
    )


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate printed by ``explain("cost")``, which has no public PySpark API."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
