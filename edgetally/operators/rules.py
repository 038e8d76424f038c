"""Evaluate candidate classification rule sets against the archive.

A rules table holds any number of named rule sets. Within a set, a path takes the category of its first
matching rule, ordered by priority and then ``rule_id``, and defaults to spam. Rules are applied to aggregated
paths, never to individual fact rows. A small table is compiled into column expressions. A larger one is applied
with an equi-join, so a rule set can scale to the size of a scanner's wordlist.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    substr,
    when,
)

from edgetally.functions.categories import (
    DEFAULT_RULES,
    MATCHERS,
    SITE,
    SPAM,
    Rule,
    is_content,
    is_not_found,
    is_served,
    is_spam,
    path_category,
)
from edgetally.functions.numbers import sum_where
from edgetally.operators.lookups import as_struct_array
from edgetally.operators.ranking import share_of_total
from edgetally.operators.skew import skew_join_aggregate

Rules = Sequence[Rule] | DataFrame
"""An ordered list of rules, or a DataFrame of one rule set that is too large to collect."""

MAX_LISTED_RULES = 1_000
"""Maximum number of rules to collect to the driver and compile into column expressions."""

_PRECEDENCE_COLUMNS = ["priority", "rule_id"]
_FALLBACK_PRIORITY = 2**31


def reclassify_history(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute each zone's all-time category breakdown under every rule set."""
    return (
        apply_rule_sets(_sum_requests_by(facts, "zone_id", "path"), rules)
        .groupBy("rule_set", "zone_id", "category")
        .agg(count("*").alias("paths"), F.sum("requests").alias("requests"))
        .withColumn("pct", share_of_total(["rule_set", "zone_id"]))
    )


def rule_change_impact(
    facts: DataFrame, rules: DataFrame, current_rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return the paths that each rule set classifies differently from ``current_rules``."""
    paths = (
        _sum_requests_by(facts, "path", "zone_id")
        .groupBy("path")
        .agg(count("*").alias("zones"), F.sum("requests").alias("requests"))
        .withColumn("old_category", path_category(current_rules))
    )
    return (
        apply_rule_sets(paths, rules)
        .filter(col("category") != col("old_category"))
        .select(
            "rule_set",
            "path",
            "old_category",
            col("category").alias("new_category"),
            "zones",
            "requests",
        )
    )


def rule_coverage(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule's match and first-match counts and ``state``: unused, shadowed by earlier rules, or active."""
    is_first_match = col("place") == 0
    usage = (
        apply_rule_sets(_sum_requests_by(facts, "path"), rules)
        .select("requests", posexplode_outer("matching").alias("place", "rule_id"))
        .groupBy("rule_id")
        .agg(
            count("*").alias("matched_paths"),
            count_if(is_first_match).alias("won_paths"),
            F.sum(when(is_first_match, col("requests"))).alias("won_requests"),
        )
    )
    state = (
        when(col("won_paths") > 0, "active")
        .when(col("matched_paths") > 0, "shadowed")
        .otherwise("unused")
    )
    return (
        rules.select("rule_id", "rule_set")
        .join(usage, "rule_id", "left")
        .fillna(0)
        .withColumn("state", state)
    )


def propose_rules(
    classified: DataFrame, min_requests: int = 10, min_zones: int = 2
) -> DataFrame:
    """Propose exact-match rules to prepend for paths whose status codes contradict their category.

    A spam path that is mostly served is a real page. A blog or site path that was never served and returned 404 in
    at least ``min_zones`` zones is treated as a scanner probe rather than a broken link.
    """
    path_stats = (
        classified.groupBy("path", "category", "zone_id")
        .agg(
            F.sum("est_requests").alias("requests"),
            sum_where(is_served()).alias("served_requests"),
            bool_or(is_not_found()).alias("is_missing"),
        )
        .groupBy(col("path").alias("pattern"), "category")
        .agg(
            count("*").alias("zones"),
            F.sum("requests").alias("requests"),
            F.sum("served_requests").alias("served_requests"),
            count_if("is_missing").alias("missing_in"),
        )
    )
    is_false_positive = is_spam() & (2 * col("served_requests") > col("requests"))
    is_probe = (
        is_content() & (col("served_requests") == 0) & (col("missing_in") >= min_zones)
    )
    return path_stats.filter(
        (col("requests") >= min_requests) & (is_false_positive | is_probe)
    ).select(
        lit("exact").alias("match_kind"),
        "pattern",
        when(is_false_positive, SITE).otherwise(SPAM).alias("category"),
        col("category").alias("old_category"),
        "zones",
        "requests",
        "served_requests",
    )


def _sum_requests_by(facts: DataFrame, *keys: str) -> DataFrame:
    return facts.groupBy(*keys).agg(F.sum("est_requests").alias("requests"))


def get_rule_set(rules: DataFrame, rule_set: str) -> Rules:
    """Return a rule set for ``classify`` (a list if small, else a DataFrame), dropping unsupported match kinds."""
    selected_rules = rules.filter(
        (col("rule_set") == rule_set) & col("match_kind").isin(*MATCHERS)
    )
    rows = selected_rules.orderBy(_PRECEDENCE_COLUMNS).take(MAX_LISTED_RULES + 1)
    if not rows:
        raise ValueError(f"rule set {rule_set!r} has no rules")
    return (
        [_as_rule(row) for row in rows]
        if len(rows) <= MAX_LISTED_RULES
        else selected_rules
    )


def classify_by_join(rows: DataFrame, rule_set: DataFrame) -> DataFrame:
    """Add a ``category`` column using one rule set. Each distinct path is matched only once."""
    categories = _apply_by_join(rows.select("path").distinct(), rule_set).select(
        "path", "category"
    )
    unclassified = rows.drop("category")
    category = coalesce("category", lit(SPAM)).alias("category")
    return skew_join_aggregate(unclassified, categories, "path", "left").select(
        *unclassified.columns, category
    )


def _as_rule(row: Row) -> Rule:
    return Rule(row.match_kind, row.pattern, row.category)


def apply_rule_sets(
    paths: DataFrame, rules: DataFrame, max_compiled: int = MAX_LISTED_RULES
) -> DataFrame:
    """Classify paths under every rule set, returning one row per distinct input row and ``rule_set``.

    Adds ``category`` and ``matching``, an array of all matching rule IDs in order of precedence.
    """
    rows = rules.orderBy(_PRECEDENCE_COLUMNS).take(max_compiled + 1)
    return (
        _apply_compiled(paths, rows)
        if 0 < len(rows) <= max_compiled
        else _apply_by_join(paths, rules)
    )


def _apply_compiled(paths: DataFrame, rules: list[Row]) -> DataFrame:
    rule_sets = {row.rule_set: [] for row in rules}
    for row in rules:
        if row.match_kind in MATCHERS:
            rule_sets[row.rule_set].append(row)

    def build_category(rows: list[Row]) -> Column:
        return path_category([_as_rule(row) for row in rows])

    def build_matches(rows: list[Row]) -> Column:
        rule_ids = array(
            *(when(_as_rule(row).matches(col("path")), row.rule_id) for row in rows)
        )
        return rule_ids.cast("array<bigint>")

    def dispatch(compile_set: Callable[[list[Row]], Column]) -> Column:
        return coalesce(
            *(
                when(col("rule_set") == name, compile_set(rows))
                for name, rows in rule_sets.items()
            )
        )

    df = paths.withColumn("rule_set", explode(lit(list(rule_sets))))
    return df.withColumns(
        {
            "category": dispatch(build_category),
            "matching": array_compact(dispatch(build_matches)),
        }
    )


def _apply_by_join(paths: DataFrame, rules: DataFrame) -> DataFrame:
    catch_all = {
        "match_kind": lit("prefix"),
        "pattern": lit(""),
        "priority": lit(_FALLBACK_PRIORITY),
        "category": lit(SPAM),
    }
    fallback_rules = rules.select("rule_set").distinct().withColumns(catch_all)
    matches = sort_array(collect_set(struct(*_PRECEDENCE_COLUMNS, "category")))
    return (
        _join_matching_rules(
            paths, rules.unionByName(fallback_rules, allowMissingColumns=True)
        )
        .groupBy(*paths.columns, "rule_set")
        .agg(
            matches[0]["category"].alias("category"),
            array_compact(matches["rule_id"]).alias("matching"),
        )
    )


def _join_matching_rules(paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule that matches its path, once per occurrence of the pattern.

    Candidate substrings of each path are used as join keys. Only the distinct (match kind, pattern length) pairs
    are sent to every task, at most four entries per length. Substrings are extracted as UTF-8 bytes, which gives
    the same matches as string comparison and allows indexing without scanning the path.
    """
    rules = rules.withColumn("pattern", col("pattern").cast("binary"))
    kind = col("match_kind")
    max_offset = length("encoded") - col("width")
    pattern_widths = (
        rules.filter(kind.isin(*MATCHERS))
        .select(kind, length("pattern").alias("width"))
        .distinct()
    )
    offsets = (
        when(max_offset < 0, None)
        .when((max_offset == 0) | (kind == "prefix"), array(lit(0)))
        .when(kind == "suffix", array(max_offset))
        .when(kind == "contains", sequence(lit(0), max_offset))
    )
    return (
        paths.withColumn("encoded", col("path").cast("binary"))
        .select("*", inline(as_struct_array(pattern_widths)))
        .withColumn("offset", explode(offsets))
        .select(
            *paths.columns,
            kind,
            substr("encoded", col("offset") + 1, "width").alias("pattern"),
        )
        .join(rules, ["match_kind", "pattern"])
    )
