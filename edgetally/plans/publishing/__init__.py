"""Plans that publish the archive as SQL views, JSON exports and snapshots."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from edgetally.jobs import collect, exports, snapshot, views
from edgetally.jobs.live_views import LiveViews
from edgetally.operators.dashboard import DEFAULT_GRANULARITY, DEFAULT_PERIOD
from edgetally.operators.totals import compute_control_totals
from edgetally.plans.inputs import (
    copy_archive,
    get_archive_layout,
    as_of,
    read_classified_facts,
    load_current_rules,
    facts,
    zones,
)
from edgetally.session import default_settings
from edgetally.sources.inputs import locate_input
from edgetally.sources.scratch import ScratchFolder, materialize

NOISY_ZONES_SQL = """
    SELECT days.zone_id, days.days, days.noisy_days, days.spam, target.path AS top_target
    FROM (
        SELECT zone_id, count(*) AS days, count_if(2 * spam > total) AS noisy_days, sum(spam) AS spam
        FROM v_daily_split
        GROUP BY zone_id
    ) AS days
    LEFT JOIN v_top_spam_30d AS target ON target.zone_id = days.zone_id AND target.rank = 1
"""

# Without this, a union of inputs partitioned by zone sends a zone's rows from every branch to a single task.
_DISABLE_UNION_PARTITIONING_CONF = {"spark.sql.unionOutputPartitioning": "false"}


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the archive and its six views, and return the row and request counts of each."""
    view_names = views.publish_views(
        facts(spark, folder), as_of(spark), load_current_rules(spark, folder)
    )
    return views.view_totals(spark, view_names)


def live_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish live views once and return their totals per zone initially, after a load, and one week later."""
    location = copy_archive(spark, folder).location
    as_of_time = as_of(spark)
    landing_location, landing_format = locate_input(spark, folder, "landed_responses")
    with LiveViews(
        spark, location, as_of_time, load_current_rules(spark, folder)
    ) as view_manager:

        def get_stage_totals(stage: str) -> DataFrame:
            return views.view_totals(spark, view_manager.names, ["zone_id"]).select(
                lit(stage).alias("stage"), "*"
            )

        published_df = materialize(get_stage_totals("published"))
        collect.collect(spark, landing_location, location, landing_format)
        # A query captures the views' files and as-of time when it is created. The last two stages can therefore run
        # as one job with separate results, while reusing the scans and shuffles of views unaffected by the as-of time.
        collected_df = get_stage_totals("collected")
        view_manager.set_clock(as_of_time + timedelta(weeks=1))
        with default_settings(spark, _DISABLE_UNION_PARTITIONING_CONF):
            return published_df.union(
                materialize(collected_df.union(get_stage_totals("week_later")))
            )


def adhoc_sql(
    spark: SparkSession,
    folder: str,
    text: str = NOISY_ZONES_SQL,
    window: tuple[datetime, datetime] | None = None,
) -> DataFrame:
    """Run ad hoc SQL on the views. The default query counts the days per zone with mostly scanner traffic."""
    return views.run_sql(
        facts(spark, folder),
        text,
        as_of(spark),
        rules=load_current_rules(spark, folder),
        window=window,
    )


def export_reports(
    spark: SparkSession,
    folder: str,
    period: str = DEFAULT_PERIOD,
    granularity: str = DEFAULT_GRANULARITY,
) -> DataFrame:
    """Export the five dashboard datasets as JSON, and list the records that were written."""
    location = ScratchFolder(spark) / "reports"
    exports.export_reports(
        read_classified_facts(spark, folder),
        zones(spark, folder),
        location,
        as_of(spark),
        period,
        granularity,
    )
    return exports.list_records(exports.read_reports(spark, location))


def export_static_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Export a JSON document per zone and combination of dashboard options, and summarize each document."""
    location = ScratchFolder(spark) / "dashboard"
    exports.export_static_dashboard(
        read_classified_facts(spark, folder),
        zones(spark, folder),
        location,
        as_of(spark),
    )
    return exports.describe_documents(exports.read_documents(spark, location))


def snapshot_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the archive, restore its table and views from the snapshot alone, and return the control totals."""
    rules = load_current_rules(spark, folder)
    layout = get_archive_layout(spark, folder)
    location = snapshot.take_snapshot(
        facts(spark, folder),
        ScratchFolder(spark) / "backups",
        as_of(spark),
        rules,
        layout,
    )
    archive_snapshot = snapshot.open_snapshot(spark, location)
    snapshot.restore_views(archive_snapshot)
    totals_df = compute_control_totals(spark.table(views.ARCHIVE_VIEW))
    return totals_df.select(
        "zone_id",
        "d",
        lit(archive_snapshot.name).alias("snapshot"),
        *totals_df.drop("zone_id", "d").columns
    )
