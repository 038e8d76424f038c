"""Site health metrics: server error incidents and bandwidth usage by path."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from edgetally.functions.categories import is_content, is_server_error
from edgetally.functions.numbers import correct_for_sampling, sum_where
from edgetally.functions.times import epoch_hour, add_hours
from edgetally.operators.dashboard import DASHBOARD_LIMIT
from edgetally.operators.periods import filter_recent
from edgetally.operators.ranking import rank_within_groups
from edgetally.schemas import ZONE_HOUR_KEY


def find_server_error_incidents(
    classified: DataFrame, min_error_rate: float = 0.25
) -> DataFrame:
    """Find runs of consecutive hours where a zone's blog and site 5xx rate is at least ``min_error_rate``.

    Scanner traffic is excluded because it constantly triggers errors. Facts are aggregated by hour before windowing.
    """
    failing_hours = (
        classified.filter(is_content())
        .groupBy(ZONE_HOUR_KEY)
        .agg(
            F.sum("est_requests").alias("requests"),
            sum_where(is_server_error()).alias("errors"),
        )
        .filter(
            (col("errors") > 0) & (col("errors") >= min_error_rate * col("requests"))
        )
    )
    incident_key = epoch_hour("ts") - row_number().over(
        Window.partitionBy("zone_id").orderBy("ts")
    )
    return (
        failing_hours.withColumn("stretch", incident_key)
        .groupBy("zone_id", "stretch")
        .agg(
            F.min("ts").alias("since"),
            add_hours(F.max("ts"), 1).alias("until"),
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
        )
        .drop("stretch")
    )


def rank_paths_by_bandwidth(
    classified: DataFrame, as_of: datetime, limit: int = DASHBOARD_LIMIT
) -> DataFrame:
    """Return each zone's top paths by recent bytes sent. Like requests, bytes are corrected for sampling."""
    est_bytes = correct_for_sampling(col("bytes"), col("sample_interval"))
    path_totals = (
        filter_recent(classified, as_of)
        .groupBy("zone_id", "path", "category")
        .agg(
            F.sum("est_requests").alias("requests"), F.sum(est_bytes).alias("est_bytes")
        )
    )
    top_paths = rank_within_groups(
        path_totals, ["zone_id"], "est_bytes", ["path"], limit
    )
    return top_paths.select(
        "zone_id", "rank", "path", "category", "requests", "est_bytes"
    )
