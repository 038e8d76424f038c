"""Folding the long tail of spam paths into a few readable families, such as ``/tmp/{name}.php``.

Each path is described by a ladder of patterns, from a specific one up to ``*``, and joins the first that fits a
given share of all distinct paths. No rung can have more than ``1 / share`` such patterns, so the number of
families stays small however many paths there are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    substring_index,
    when,
)

from edgetally.functions.categories import is_served, is_spam
from edgetally.functions.numbers import percentage, sum_where
from edgetally.operators.ranking import most_requested
from edgetally.sources.scratch import materialize

MIN_SHARE = 0.01
MIN_PATHS = 5
ANY_PATH = "*"


def assign_path_families(
    classified: DataFrame, min_share: float = MIN_SHARE, min_paths: int = MIN_PATHS
) -> DataFrame:
    """Return each distinct spam path with its ``family`` and totals."""
    if not 0.0001 <= min_share <= 1:
        raise ValueError(
            "min_share must lie between 0.0001 and 1, as it bounds the number of families"
        )
    paths = materialize(
        classified.filter(is_spam())
        .groupBy("path")
        .agg(
            F.sum("est_requests").alias("requests"),
            sum_where(is_served()).alias("served_requests"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
        .withColumn("ladder", _candidate_patterns(col("path")))
    )
    min_support = greatest(paths.agg(count("*")).scalar() * min_share, lit(min_paths))
    pattern_counts = (
        paths.select(explode("ladder").alias("pattern")).groupBy("pattern").count()
    )
    frequent_patterns = (
        pattern_counts.filter(col("count") >= min_support)
        .agg(collect_list("pattern"))
        .scalar()
    )
    matching_patterns = F.filter(
        "ladder", lambda pattern: array_contains("common", pattern)
    )
    return (
        paths.withColumn("common", frequent_patterns)
        .withColumn("family", coalesce(get(matching_patterns, 0), lit(ANY_PATH)))
        .select(
            "path", "family", "requests", "served_requests", "first_seen", "last_seen"
        )
    )


def summarize_families(families: DataFrame) -> DataFrame:
    """Aggregate to one row per family. A high ``served_pct`` indicates real pages misclassified as spam."""
    return families.groupBy("family").agg(
        count("*").alias("paths"),
        F.sum("requests").alias("requests"),
        percentage(F.sum("served_requests"), F.sum("requests")).alias("served_pct"),
        most_requested("path").alias("example"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _candidate_patterns(path: Column) -> Column:
    """Return a path's candidate patterns, most specific first.

    For ``/a/b/c/x7.php``: ``/a/b/c/{name}.php``, ``/a/b/*``, ``/a/*``, the fully templated path, then ``*.php``.
    """
    file_name = substring_index(path, "/", -1)
    directory = left(path, length(path) - length(file_name))
    extension = regexp_extract(file_name, r"(?<=.)\.[A-Za-z][A-Za-z0-9]{0,5}\z", 0)
    stem = left(file_name, length(file_name) - length(extension))

    def prefix_pattern(depth: int) -> Column:
        return concat(
            regexp_substr(path, lit(rf"^/(?:[^/]+/){{{depth}}}")), lit(ANY_PATH)
        )

    patterns = array(
        concat(directory, _to_template(stem), extension),
        prefix_pattern(2),
        prefix_pattern(1),
        concat(_to_template(directory), _to_template(stem), extension),
        when(extension != "", concat(lit(ANY_PATH), extension)),
    )
    return array_distinct(array_compact(patterns))


def _to_template(text: Column) -> Column:
    """Replace each word, hyphenated or not, with ``{name}`` and each number with ``{n}``, keeping punctuation."""
    words_masked = regexp_replace(
        text, r"(?<![\p{L}\p{N}_-])(?!\d++(?![\p{L}\p{N}_-]))[\p{L}\p{N}_-]++", "{name}"
    )
    return regexp_replace(words_masked, r"\d+", "{n}")
