"""Mix sources to target weights by Poisson resampling, using only built-in DataFrame functions.

A source's repetition rate is its target size divided by its current size. The number of copies of each document is
drawn independently from a Poisson distribution with that mean, which both downsamples large sources and upsamples
small ones. The copies are then globally shuffled.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    nanvl,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from edgetally.functions.evaluation import let
from edgetally.llm.documents import (
    field,
    get_original_columns,
    unprefix_columns,
    to_utf8_bytes,
    prefix_columns,
)
from edgetally.session import fixed_task_count
from edgetally.sources.scratch import materialize

Weights = Callable[[Column, Column], Column]
"""Maps a source's name and current size to its relative weight."""

MAX_BROADCAST_BYTES = 16 * 2**20
_BYTES_PER_SOURCE = 64
_BYTES_PER_TASK = 128 * 2**20
_COPIES_PER_BATCH = 64


def fixed_weights(weights: Mapping[str | None, float], others: float = 0.0) -> Weights:
    """Weight sources by name, defaulting to ``others``. The key ``None`` matches rows with a null source."""
    if not all(0 <= weight < math.inf for weight in [*weights.values(), others]):
        raise ValueError("weights must be finite and not negative")

    def get_weight(source: Column, _size: Column) -> Column:
        cases = [
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return coalesce(*cases, lit(float(others)))

    return get_weight


def tempered_weights(exponent: float) -> Weights:
    """Weight sources by size raised to ``exponent``: 1 keeps the current mixture, and 0 weights them equally."""
    return lambda _source, size: F.pow(size, exponent)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    epochs: float = 1.0,
    seed: int = 0,
    source_column: str = "source",
    text_column: str = "text",
    size_column: str | None = None,
) -> DataFrame:
    """Resample rows so that each source's expected size is proportional to its weight.

    Size is measured in bytes of text, or by ``size_column`` (e.g. a token count), and the expected total is ``epochs``
    times the input size. Each row gets its source's ``repetition_rate``, a zero-based ``copy`` index and a
    ``shuffle_key``, and the output is globally sorted by that key. Counts and order depend only on the seed and the
    row values, not on input order or partitioning.

    Rows with a null source are treated as one source. Null, NaN and negative sizes count as 0, and those rows are
    sampled at their source's rate. A source with size 0 or weight 0 is dropped. Duplicate rows share one draw whose
    mean is their count times the rate, which has the same distribution as the sum of independent draws.
    """
    if not 0 <= epochs < math.inf:
        raise ValueError("epochs must be finite and not negative")
    source = field(source_column).cast("string")
    text_bytes = length(to_utf8_bytes(field(text_column)))
    size = (
        greatest(nanvl(field(size_column).cast("double"), lit(0.0)), lit(0.0))
        if size_column
        else text_bytes
    )
    rows = prefix_columns(docs)
    row_hash = _row_hash(docs, seed)

    source_stats = materialize(
        _compute_source_weights(rows, source, row_hash, size, text_bytes, weights)
    )
    unscaled_rate = coalesce(try_divide("weight", "size"), lit(0.0))
    totals = source_stats.agg(
        coalesce(try_divide(F.sum("size") * epochs, F.sum("weight")), lit(0.0)).alias(
            "scale"
        ),
        coalesce(F.sum(unscaled_rate * col("bytes")), lit(0.0)).alias("bytes"),
        coalesce(F.max(unscaled_rate * col("most_listings")), lit(0.0)).alias(
            "highest_mean"
        ),
        coalesce(F.max("most_listings") > 1, lit(False)).alias("has_equal_rows"),
        coalesce(
            F.sum(length(to_utf8_bytes(col("source"))) + _BYTES_PER_SOURCE), lit(0)
        ).alias("table_bytes"),
    ).first()
    rates = source_stats.select("source", (unscaled_rate * totals.scale).alias("rate"))

    if totals.has_equal_rows:
        rows = rows.groupBy(*get_original_columns(rows).values()).agg(
            F.count("*").alias("listings")
        )
    else:
        rows = rows.withColumn("listings", lit(1))
    # Above the broadcast threshold, use a shuffle join and let AQE split skewed sources across tasks.
    rates = broadcast(rates) if totals.table_bytes <= MAX_BROADCAST_BYTES else rates
    with_rates = rows.join(rates, source.eqNullSafe(col("source"))).withColumn(
        "draw", row_hash
    )
    uniform = shiftrightunsigned("draw", 11) / float(2**53)
    with_counts = with_rates.withColumn(
        "copies", poisson_quantile(uniform, col("rate") * col("listings"))
    )
    copies = _explode_copies(with_counts, totals.highest_mean * totals.scale)

    num_tasks = max(
        fixed_task_count(docs.sparkSession),
        math.ceil(totals.bytes * totals.scale / _BYTES_PER_TASK),
    )
    output_columns = {
        "repetition_rate": col("rate"),
        "copy": col("copy"),
        "shuffle_key": col("shuffle_key"),
    }
    return unprefix_columns(_shuffle(copies, num_tasks), output_columns)


def poisson_quantile(uniform: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``uniform``, which must be in [0, 1).

    Probabilities are summed relative to that of the lowest count within nine standard deviations, beyond which
    they are below double precision. Unlike ``exp(-mean)``, this does not underflow for a large mean.
    """
    min_count = greatest(floor(mean - 9 * sqrt(mean)), lit(0))
    counts = sequence(min_count + 1, ceil(mean + 9 * sqrt(mean)) + 20)

    def make_state(count: Column, term: Column, total: Column) -> Column:
        return struct(count.alias("count"), term.alias("term"), total.alias("total"))

    def sum_until(limit: Column) -> Column:
        def add_term(acc: Column, count: Column) -> Column:
            term = acc["term"] * mean / count
            return when(acc["total"] > limit, acc).otherwise(
                make_state(count, term, acc["total"] + term)
            )

        return aggregate(counts, make_state(min_count, lit(1.0), lit(1.0)), add_term)

    return let(
        uniform * sum_until(lit(math.inf))["total"],
        lambda limit: sum_until(limit)["count"],
    )


def _row_hash(docs: DataFrame, seed: int) -> Column:
    def to_hashable(name: str, dtype: str) -> Column:
        return (
            field(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else field(name)
        )

    return xxhash64(
        lit(seed), *(to_hashable(name, dtype) for name, dtype in docs.dtypes)
    )


def _compute_source_weights(
    rows: DataFrame,
    source: Column,
    row_hash: Column,
    size: Column,
    text_bytes: Column,
    weights: Weights,
) -> DataFrame:
    """Compute each source's ``size``, ``bytes`` and ``weight``, and the count of its most duplicated row."""
    distinct_rows = rows.groupBy(source.alias("source"), row_hash.alias("draw")).agg(
        F.sum(size).alias("size"),
        F.sum(text_bytes).alias("bytes"),
        F.count("*").alias("listings"),
    )
    source_stats = distinct_rows.groupBy("source").agg(
        F.sum("size").alias("size"),
        F.sum("bytes").alias("bytes"),
        F.max("listings").alias("most_listings"),
    )
    weight = when(col("size") > 0, weights(col("source"), col("size")))
    return source_stats.withColumn("weight", greatest(weight, lit(0.0)))


def _explode_copies(with_counts: DataFrame, max_mean: float) -> DataFrame:
    """Explode to one row per ``copy``. Rows with many copies are first batched and repartitioned to avoid skew."""
    batch_starts = sequence(lit(0), col("copies") - 1, lit(_COPIES_PER_BATCH))
    batches = with_counts.withColumn(
        "lot", explode(when(col("copies") > 0, batch_starts))
    )
    if max_mean > _COPIES_PER_BATCH:
        is_skewed = col("copies") > _COPIES_PER_BATCH
        repartitioned = batches.filter(is_skewed).repartition(
            fixed_task_count(batches.sparkSession), "draw", "lot"
        )
        batches = batches.filter(~is_skewed).unionByName(repartitioned)
    copy_ids = sequence("lot", least(col("lot") + _COPIES_PER_BATCH, "copies") - 1)
    return batches.select(
        *get_original_columns(batches).values(),
        "rate",
        "draw",
        explode(copy_ids).alias("copy")
    )


def _shuffle(copies: DataFrame, num_tasks: int) -> DataFrame:
    """Sort globally by a hash. The hash is uniform, so range partitioning needs no sampling pass."""
    keyed = copies.withColumn(
        "shuffle_key", shiftrightunsigned(xxhash64("draw", "copy"), 1)
    )
    partition_id = shiftright(shiftright("shuffle_key", 32) * num_tasks, 31).cast("int")
    return keyed.repartitionById(num_tasks, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
