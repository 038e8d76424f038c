"""Calibrate sampled country-by-status estimates against the service's unsampled country and status totals."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
)

from edgetally.functions.times import utc_day
from edgetally.operators.periods import filter_to_slot_range
from edgetally.schemas import ZONE_HOUR_KEY

ITERATIONS = 20

_ZONE_DAY_KEY = ["zone_id", "d"]
_CELL_COLUMNS = ["country", "status", "est_requests"]


def calibrate_estimates(
    facts: DataFrame, totals: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Run iterative proportional fitting per zone and day, over the hours present in both the archive and ``totals``.

    Spark first aggregates the facts into cells. Each zone-day then has at most one cell per country and status code
    regardless of traffic volume, so it is fitted in memory rather than with two shuffles per iteration.
    """
    cells = sort_array(
        collect_list(struct(*_CELL_COLUMNS, "country_target", "status_target"))
    )
    return (
        _build_cells_with_targets(filter_to_slot_range(facts, totals), totals)
        .groupBy(_ZONE_DAY_KEY)
        .agg(cells.alias("cell"))
        .withColumn("calibrated", _fit_cells(col("cell"), iterations))
        .select(*_ZONE_DAY_KEY, inline(arrays_zip("cell", "calibrated")))
        .select(
            *_ZONE_DAY_KEY, *(f"cell.{name}" for name in _CELL_COLUMNS), "calibrated"
        )
    )


def _build_cells_with_targets(facts: DataFrame, totals: DataFrame) -> DataFrame:
    cells = (
        facts.join(totals, ZONE_HOUR_KEY, "left_semi")
        .groupBy("zone_id", utc_day("ts").alias("d"), "country", "status")
        .agg(F.sum("est_requests").alias("est_requests"))
    )
    matched_totals = totals.join(
        facts.select(ZONE_HOUR_KEY).distinct(), ZONE_HOUR_KEY, "left_semi"
    )

    def aggregate_targets(
        array_column: str, margin: str, category: Column
    ) -> DataFrame:
        exploded = matched_totals.select(
            "zone_id", utc_day("ts").alias("d"), inline(array_column)
        )
        return exploded.groupBy(*_ZONE_DAY_KEY, category.alias(margin)).agg(
            F.sum("requests").alias(f"{margin}_target")
        )

    by_country = aggregate_targets("countries", "country", col("item"))
    by_status = aggregate_targets(
        "statuses", "status", col("item").try_cast("smallint")
    )
    return cells.join(by_country, [*_ZONE_DAY_KEY, "country"], "left").join(
        by_status, [*_ZONE_DAY_KEY, "status"], "left"
    )


def _fit_cells(cells: Column, iterations: int) -> Column:
    """Return the fitted value of each of a day's cells. Scaling is vectorized across all days in an Arrow batch."""

    @arrow_udf("array<double>")
    def fit(daily_cells: pa.Array) -> pa.Array:
        flat_cells = daily_cells.flatten()
        day_indices = daily_cells.value_parent_indices().to_numpy()

        def encode_margin(name: str) -> tuple[np.ndarray, np.ndarray]:
            codes = flat_cells.field(name).dictionary_encode().indices.to_numpy()
            _, group_ids = np.unique(
                day_indices * len(flat_cells) + codes, return_inverse=True
            )
            return group_ids, flat_cells.field(f"{name}_target").fill_null(0).to_numpy()

        values = flat_cells.field("est_requests").to_numpy().astype(float)
        for group_ids, targets in [
            encode_margin("country"),
            encode_margin("status"),
        ] * iterations:
            sums = np.bincount(group_ids, values)[group_ids]
            values *= np.divide(
                targets, sums, out=np.ones_like(sums), where=(targets > 0) & (sums > 0)
            )
        offsets = daily_cells.offsets.to_numpy()
        return pa.ListArray.from_arrays(offsets - offsets[0], values)

    return fit(cells)
