"""Analytics service limits and the collection settings derived from them."""

CHUNK_HOURS = 24
"""Maximum time window for a single request."""

GROUP_CAP = 10_000
"""Maximum number of groups per response. The service does not support pagination."""

RETENTION_DAYS = 30
"""How long the service retains hourly data."""

LOOK_BACK_HOURS = 4
"""Number of complete hours fetched by each hourly run."""

LATENESS_HOURS = LOOK_BACK_HOURS - 1
"""Allowed lateness: the time between the end of an hour and its final fetch."""
