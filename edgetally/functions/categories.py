"""Classify request paths as content (blog), supporting pages and assets (site) or scanner noise (spam).

Categories are computed at query time and never stored, so changing the rules reclassifies all historical data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

CATEGORIES = BLOG, SITE, SPAM = ("blog", "site", "spam")

MATCHERS: dict[str, Callable[[Column, Column | str], Column]] = {
    "exact": lambda path, pattern: path == pattern,
    "prefix": lambda path, pattern: path.startswith(pattern),
    "suffix": lambda path, pattern: path.endswith(pattern),
    "contains": lambda path, pattern: path.contains(pattern),
}


@dataclass(frozen=True)
class Rule:
    """A rule that assigns ``category`` to paths matching the literal, case-sensitive ``pattern``."""

    match_kind: str
    pattern: str
    category: str

    def __post_init__(self) -> None:
        if self.match_kind not in MATCHERS:
            raise ValueError(
                f"unknown match kind {self.match_kind!r}; choose from {', '.join(MATCHERS)}"
            )

    def matches(self, path: Column) -> Column:
        return MATCHERS[self.match_kind](path, self.pattern)


# The blog post path prefix, and the supporting pages and directories created by a static site generator.
BLOG_PREFIX = "/blog/"
SITE_PAGES = (
    "",
    "/",
    "/index.html",
    "/sitemap.xml",
    "/sitemap.xml.gz",
    "/robots.txt",
    "/favicon.ico",
    "/manifest.json",
    "/404.html",
    "/search.html",
)
SITE_PREFIXES = ("/assets/", "/categories/", "/tags/", "/archive", "/about")

DEFAULT_RULES = (
    Rule("prefix", BLOG_PREFIX, BLOG),
    *(Rule("exact", page, SITE) for page in SITE_PAGES),
    *(Rule("prefix", prefix, SITE) for prefix in SITE_PREFIXES),
)

# HTTP status codes for successfully served pages and for missing pages.
SERVED_STATUSES = (200, 304)
NOT_FOUND_STATUS = 404


def path_category(rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """Return the category of the first rule that matches the ``path`` column, defaulting to spam."""
    return _compile_rules(tuple(rules))


def category_pushdown_filter(
    category: str, rules: Sequence[Rule] = DEFAULT_RULES
) -> Column:
    """Build a predicate matching a superset of the category's paths. Unlike a category filter, it supports pushdown."""
    category_rules = [rule for rule in rules if rule.category == category]
    return (
        _matches_any(category_rules)
        if category_rules and category != SPAM
        else lit(category == SPAM)
    )


@lru_cache(maxsize=16)
def _compile_rules(rules: tuple[Rule, ...]) -> Column:
    """Compile the rules into a CASE WHEN expression.

    The first branch is kept separate so that Catalyst can simplify ``category = 'blog'`` to that branch's condition.
    """
    if not rules:
        return lit(SPAM)
    first, *rest = [
        (_matches_any(list(group)), category)
        for category, group in groupby(rules, attrgetter("category"))
    ]
    else_expr = when(lit(False), SPAM)
    for condition, category in rest:
        else_expr = else_expr.when(condition, category)
    return when(*first).otherwise(else_expr.otherwise(SPAM))


def _matches_any(rules: Sequence[Rule]) -> Column:
    """Combine the rules into a balanced OR tree. Spark traverses it recursively, so a long chain overflows the stack."""
    mid = len(rules) // 2
    return (
        _matches_any(rules[:mid]) | _matches_any(rules[mid:])
        if mid
        else rules[0].matches(col("path"))
    )


def is_served() -> Column:
    return col("status").isin(*SERVED_STATUSES)


def is_not_found() -> Column:
    return col("status") == NOT_FOUND_STATUS


def is_server_error() -> Column:
    return col("status").between(500, 599)


def is_spam() -> Column:
    return col("category") == SPAM


def is_content() -> Column:
    return col("category").isin(BLOG, SITE)


def is_legitimate() -> Column:
    """Return true for successfully served blog or site pages."""
    return is_content() & is_served()


def is_post_read() -> Column:
    return (col("category") == BLOG) & is_served()
