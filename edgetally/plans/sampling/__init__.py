"""Plans that assess sampled estimates and compute approximate aggregates from sketches."""

from pyspark.sql import DataFrame, SparkSession

from edgetally.jobs import migrations
from edgetally.operators import calibration, probes, sampling, sketches
from edgetally.operators.reports import classify
from edgetally.operators.rollup import fill_unknowns
from edgetally.plans.inputs import (
    get_archive_layout,
    as_of,
    read_classified_facts,
    load_current_rules,
    facts,
    get_feed_layout,
    probe_responses,
    request_log,
)
from edgetally.sources.archive import open_archive
from edgetally.sources.scratch import ScratchFolder, materialize
from edgetally.sources.table import overwrite_table


def _load_unsampled_totals(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(
        probes.get_latest_totals(
            probes.parse_totals_records(probe_responses(spark, folder))
        )
    )


def recompute_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Write a copy of the archive with recomputed estimates, and return the rows that changed."""
    target_table = open_archive(
        spark, ScratchFolder(spark) / "archive", get_archive_layout(spark, folder)
    )
    return migrations.recompute_estimates(facts(spark, folder), target_table)


def sampling_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how much of each zone's daily traffic is estimated from samples."""
    return sampling.sampling_activity(facts(spark, folder))


def estimate_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 95% confidence intervals for requests per zone and category in the last 30 days."""
    return sampling.estimate_confidence(
        read_classified_facts(spark, folder), as_of(spark)
    )


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each zone's daily estimates with the service's unsampled totals."""
    return sampling.reconcile_totals(
        facts(spark, folder), _load_unsampled_totals(spark, folder)
    )


def calibrate_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Scale daily estimates by country and status to match the unsampled marginal totals of both dimensions."""
    return calibration.calibrate_estimates(
        facts(spark, folder), _load_unsampled_totals(spark, folder)
    )


def resample_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return an unbiased sample of the request log with about 50 rows per zone and day."""
    sampled_df = sampling.resample_log(request_log(spark, folder))
    return overwrite_table(
        sampled_df,
        ScratchFolder(spark) / "thinned_log",
        get_feed_layout(spark, folder, "request_log"),
    )


def approx_distinct_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct path counts per category by day, by month and overall from persisted daily sketches."""
    daily_sketches_df = sketches.build_daily_path_sketches(
        read_classified_facts(spark, folder)
    )
    return sketches.estimate_distinct_paths(
        overwrite_table(daily_sketches_df, ScratchFolder(spark) / "path_sketches")
    )


def approx_top_spam(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 50 most requested spam paths of all time using fixed memory."""
    return sketches.estimate_top_spam_paths(read_classified_facts(spark, folder))


def approx_response_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, p95, p99 and maximum response size per zone and category."""
    return sketches.estimate_response_size_quantiles(
        classify(
            fill_unknowns(request_log(spark, folder)), load_current_rules(spark, folder)
        )
    )
