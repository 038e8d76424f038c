"""Analyze scanner traffic: probed paths, source countries and campaigns of related paths."""

import math
from collections.abc import Iterator
from datetime import datetime
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from edgetally.functions.categories import is_legitimate, is_served, is_spam
from edgetally.functions.numbers import percentage, sum_where
from edgetally.functions.times import utc_day
from edgetally.operators.cooccurrence import (
    SimilarityThreshold,
    cluster_by_cooccurrence,
)
from edgetally.operators.periods import days_before, is_recent, filter_recent
from edgetally.operators.ranking import most_requested
from edgetally.operators.skew import skew_join_aggregate
from edgetally.sources.scratch import materialize

CAMPAIGN_THRESHOLD = SimilarityThreshold(min_shared=3, min_jaccard=Fraction(1, 4))
HEAVY_HITTER_SHARE = Fraction(1, 200)

_INITIAL_DEPTH_STEP = 8


def spam_false_positives(classified: DataFrame, as_of: datetime) -> DataFrame:
    """Find spam paths whose recent requests were mostly served. These are candidates for new rules."""
    return (
        filter_recent(classified, as_of)
        .filter(is_spam())
        .groupBy("zone_id", "path")
        .agg(
            F.sum("est_requests").alias("requests"),
            sum_where(is_served()).alias("served_requests"),
            F.max(when(is_served(), col("ts"))).alias("last_served"),
        )
        .filter(2 * col("served_requests") > col("requests"))
    )


def new_scanner_paths(
    classified: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Find spam paths first seen in the last ``days`` across all zones, with their first zone and zone count."""
    # Any older row disqualifies a path, so older rows do not need to be grouped by zone.
    recent_zone_id = when(is_recent(as_of, days), col("zone_id")).alias("zone_id")
    zone_stats = (
        classified.filter(is_spam())
        .groupBy("path", recent_zone_id)
        .agg(F.min("ts").alias("ts"), F.sum("est_requests").alias("requests"))
    )
    return (
        zone_stats.groupBy("path")
        .agg(
            F.min("ts").alias("first_seen"),
            min_by("zone_id", struct("ts", "zone_id")).alias("first_zone_id"),
            count("*").alias("zones"),
            F.sum("requests").alias("requests"),
        )
        .filter(col("first_seen") > days_before(as_of, days))
    )


def scanner_reach(classified: DataFrame) -> DataFrame:
    """Summarize the zones, source countries and active period of each spam path.

    Grouping sets aggregate each path by zone, by country and by day in a single pass. Counting those groups gives
    the three exact distinct counts, and the country groups provide the remaining metrics.
    """
    grouping_sets = [["path", "zone_id"], ["path", "country"], ["path", "day"]]
    groups = (
        classified.filter(is_spam())
        .withColumn("day", utc_day("ts"))
        .groupingSets(grouping_sets, "path", "zone_id", "country", "day")
        .agg(
            F.sum("est_requests").alias("requests"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )
    return groups.groupBy("path").agg(
        sum_where(col("country").isNotNull(), "requests").alias("requests"),
        count("zone_id").alias("zones"),
        count("country").alias("countries"),
        count("day").alias("days"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        most_requested("country").alias("top_country"),
    )


def country_spam_share(
    classified: DataFrame, regions: DataFrame, as_of: datetime
) -> DataFrame:
    """Compare recent spam and legitimate requests per country, across all zones."""
    country_totals = (
        filter_recent(classified, as_of)
        .groupBy("country")
        .agg(
            F.sum("est_requests").alias("requests"),
            sum_where(is_spam()).alias("spam_requests"),
            sum_where(is_legitimate()).alias("legit_requests"),
        )
    )
    return country_totals.join(
        regions, lower("country") == col("region_key"), "left"
    ).select(
        "country",
        "name",
        "requests",
        "spam_requests",
        "legit_requests",
        percentage(col("spam_requests"), col("requests")).alias("spam_pct"),
    )


def find_scanner_campaigns(
    classified: DataFrame, threshold: SimilarityThreshold = CAMPAIGN_THRESHOLD
) -> DataFrame:
    """Cluster spam paths into campaigns, so that one rule can cover a scanner's entire wordlist.

    A visit is a (zone, hour, country) tuple. Two paths are linked if their shared visits meet ``threshold``. Each
    campaign is a connected component, identified by its lexicographically smallest path.
    """
    visits = materialize(
        classified.filter(is_spam())
        .groupBy(
            col("path").alias("item"),
            struct("zone_id", "ts", "country").alias("basket"),
        )
        .agg(F.sum("est_requests").alias("requests"))
    )
    paths = visits.groupBy("item").agg(
        count("*").alias("visits"), F.sum("requests").alias("requests")
    )
    members = materialize(
        paths.join(cluster_by_cooccurrence(visits, threshold), "item")
    )
    campaigns = members.groupBy("component").agg(
        count("*").alias("campaign_paths"), F.sum("requests").alias("campaign_requests")
    )
    return skew_join_aggregate(members, campaigns, "component").select(
        col("item").alias("path"),
        col("component").alias("campaign"),
        "campaign_paths",
        "campaign_requests",
        "visits",
    )


def find_heavy_spam_prefixes(
    classified: DataFrame, min_share: Fraction = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find the most specific path prefixes with at least ``min_share`` of spam requests (hierarchical heavy hitters).

    Prefixes are evaluated bottom-up. A prefix qualifies if its residual count, which excludes requests assigned to
    deeper heavy hitters, meets the threshold. Its total must therefore meet it too, which leaves at most
    ``1 / min_share`` candidates per depth regardless of archive size. A prefix whose paths all fall under one child
    cannot qualify, because the child is evaluated first. Totals are computed with a distributed aggregation, and
    residuals with a fold over the short list of branching candidate prefixes.
    """
    paths = materialize(
        classified.filter(is_spam())
        .groupBy("path")
        .agg(F.sum("est_requests").alias("requests"))
    )
    total_spam_requests = paths.agg(zeroifnull(F.sum("requests"))).first()[0]
    min_requests = max(1, math.ceil(total_spam_requests * min_share))

    def append_if_heavy(acc: Column, candidate: Column) -> Column:
        descendants = F.filter(
            acc, lambda node: node["prefix"].startswith(candidate["prefix"])
        )

        def get_residual(metric: str) -> Column:
            return aggregate(
                descendants,
                candidate[metric],
                lambda remaining, node: remaining - node[metric],
            )

        residual = candidate.withField("paths", get_residual("paths")).withField(
            "requests", get_residual("requests")
        )
        return when(
            get_residual("requests") >= min_requests, concat(acc, array(residual))
        ).otherwise(acc)

    prefixes = reduce(DataFrame.union, _iter_heavy_prefixes(paths, min_requests))
    parents = prefixes.select(_folder("prefix", col("depth") - 1), "paths")
    entry = struct(
        "depth", "prefix", "paths", "requests", col("requests").alias("total_requests")
    )
    branching_prefixes = prefixes.join(parents, ["prefix", "paths"], "left_anti")
    candidates = branching_prefixes.agg(
        sort_array(collect_list(entry), asc=False).alias("folders")
    )
    heavy_hitters = candidates.select(
        inline(aggregate("folders", F.slice("folders", 1, 0), append_if_heavy))
    )
    return heavy_hitters.select(
        "prefix", "depth", "paths", "requests", "total_requests"
    )


def _iter_heavy_prefixes(paths: DataFrame, min_requests: int) -> Iterator[DataFrame]:
    """Yield prefixes with at least ``min_requests`` requests, doubling the depth range on each iteration.

    Each iteration descends only into the previous one's deepest heavy prefixes, first skipping the levels shared
    by all paths under each of them.
    """
    remaining = paths.withColumn("passed", lit(0))
    step = _INITIAL_DEPTH_STEP
    depth = regexp_count("path", lit("/"))
    while True:
        start = col("passed") + 1
        end = col("passed") + step
        heavy_prefixes = materialize(
            remaining.withColumn(
                "depth",
                explode(when(depth >= start, sequence(start, least(end, depth)))),
            )
            .groupBy(
                "depth",
                _folder("path", col("depth")),
                (col("depth") == end).alias("is_last"),
            )
            .agg(count("*").alias("paths"), F.sum("requests").alias("requests"))
            .filter(col("requests") >= min_requests)
        )
        yield heavy_prefixes
        # Frontier prefixes cover disjoint sets of paths, so there are at most 1 / min_share to broadcast.
        frontier = broadcast(heavy_prefixes.filter("is_last").select("prefix"))
        if frontier.isEmpty():
            return
        descendants = (
            remaining.filter(depth > end)
            .withColumn("prefix", _folder("path", end))
            .join(frontier, "prefix")
        )
        shared = descendants.groupBy("prefix").agg(
            _common_prefix_depth(F.min("path"), F.max("path")).alias("shared")
        )
        skip_depth = greatest(end, col("shared") - 1).alias("passed")
        remaining = materialize(
            descendants.join(broadcast(shared), "prefix").select(
                "path", "requests", skip_depth
            )
        )
        step *= 2


def _folder(path_col: str, depth: Column) -> Column:
    """Return the path's ``prefix`` up to and including its ``depth``-th slash, or null at depth 0."""
    prefix = call_function("substring_index", col(path_col), lit("/"), depth)
    return when(depth > 0, concat(prefix, lit("/"))).alias("prefix")


def _common_prefix_depth(left_path: Column, right_path: Column) -> Column:
    """Return the depth of the longest common directory prefix of two paths."""
    segments = (
        regexp_extract_all(path, lit(r"\G[^/]*+/"), 0)
        for path in (left_path, right_path)
    )
    segment_matches = zip_with(*segments, lambda left, right: left.eqNullSafe(right))
    return (array_position(array_append(segment_matches, False), False) - 1).cast("int")
