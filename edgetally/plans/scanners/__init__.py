"""Plans that analyze scanner traffic and tune the rules that separate it from legitimate traffic."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from edgetally.jobs import scanner_model
from edgetally.operators import path_families, posts, rules, scanners
from edgetally.plans.inputs import (
    as_of,
    read_classified_facts,
    load_current_rules,
    facts,
)
from edgetally.sources.inputs import read_input
from edgetally.sources.scratch import ScratchFolder, materialize

logger = logging.getLogger(__name__)

HOLDOUT_PERIOD = timedelta(days=30)
"""Labels from this trailing period are held out for evaluation and never used for training."""


def reclassify_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the category breakdown of each zone's full history under each candidate rule set."""
    return rules.reclassify_history(
        facts(spark, folder), read_input(spark, folder, "path_rules")
    )


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Find the paths that each candidate rule set would reclassify."""
    candidate_rules_df = read_input(spark, folder, "path_rules")
    return rules.rule_change_impact(
        facts(spark, folder), candidate_rules_df, load_current_rules(spark, folder)
    )


def rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the paths and requests classified by each rule and report whether the rule is ever used."""
    return rules.rule_coverage(
        facts(spark, folder), read_input(spark, folder, "path_rules")
    )


def propose_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Propose rules for paths whose status codes across all zones indicate misclassification."""
    return rules.propose_rules(read_classified_facts(spark, folder))


def spam_false_positives(spark: SparkSession, folder: str) -> DataFrame:
    """Find legitimate pages that the rules classify as spam."""
    return scanners.spam_false_positives(
        read_classified_facts(spark, folder), as_of(spark)
    )


def failing_content_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find paths that are classified as content but only return errors."""
    return posts.failing_content_paths(
        read_classified_facts(spark, folder), as_of(spark)
    )


def new_scanner_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find spam paths not seen in any zone before the last week."""
    return scanners.new_scanner_paths(
        read_classified_facts(spark, folder), as_of(spark)
    )


def scanner_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct zones, source countries and active days for each spam path."""
    return scanners.scanner_reach(read_classified_facts(spark, folder))


def country_spam_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the scanner and reader shares of each country's traffic in the last 30 days."""
    regions_df = read_input(spark, folder, "geo_regions")
    return scanners.country_spam_share(
        read_classified_facts(spark, folder), regions_df, as_of(spark)
    )


def scanner_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Group spam paths into campaigns by co-occurrence."""
    return scanners.find_scanner_campaigns(read_classified_facts(spark, folder))


def heavy_spam_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the best candidate directories for prefix rules, each accounting for at least 0.5% of all spam."""
    return scanners.find_heavy_spam_prefixes(read_classified_facts(spark, folder))


def scanner_path_families(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each spam path to a family based on its structure."""
    return path_families.assign_path_families(read_classified_facts(spark, folder))


def cluster_scanner_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all spam paths into a few families and return each family's size and an example path."""
    return path_families.summarize_families(scanner_path_families(spark, folder))


def learn_scanner_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a scanner model, score every known path with it, and log its held-out accuracy."""
    scores_df = materialize(_compute_path_scores(spark, folder))
    accuracy_df = scanner_model.held_out_accuracy(
        scores_df, read_input(spark, folder, "path_labels")
    )
    logger.info("held-out accuracy: %s", accuracy_df.first().asDict())
    return scores_df


def scanner_model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the accuracy of the scanner model and the default rules against later labels for unseen paths."""
    return scanner_model.held_out_accuracy(
        _compute_path_scores(spark, folder), read_input(spark, folder, "path_labels")
    )


def _compute_path_scores(spark: SparkSession, folder: str) -> DataFrame:
    labels_df = read_input(spark, folder, "path_labels")
    model_location = ScratchFolder(spark) / "model"
    scanner_model.train(labels_df, as_of(spark) - HOLDOUT_PERIOD, model_location)
    return scanner_model.score_paths(
        facts(spark, folder),
        labels_df,
        model_location,
        load_current_rules(spark, folder),
    )
