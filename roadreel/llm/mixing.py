"""Mix corpus sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its actual size. Each document's copy count
is drawn from a Poisson distribution with that mean, by evaluating the inverse CDF at the document's
hash. The mix matches the weights in expectation, needs no per-source ordering and is deterministic.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exp,
    expr,
    greatest,
    isnull,
    lit,
    map_from_arrays,
    octet_length,
    shiftrightunsigned,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from roadreel.runtime import broadcast_if_small, stage, task_count

# A document's copies are generated in batches of this size, so they can be spread across tasks.
_LOT = 1024


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
    source_col: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Compute the ``size``, target ``share`` and sampling ``rate`` of each ``source``.

    ``size`` is the document size expression, by default the byte length of ``text``; null counts as
    0. The target mix size is ``epochs`` times the corpus size. Without ``weights``, a source's weight
    is its size to the power ``smoothing``. With ``weights``, unlisted sources get weight 0. Null is
    treated as its own source. A source of size 0 gets no share, since upsampling could not fill it.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("weights and epochs must not be negative")
    size = octet_length("text") if size is None else size
    weight = (
        F.pow("size", smoothing) if weights is None else _lookup_source_weight(weights)
    )
    sources = stage(
        docs.groupBy(col(source_col).cast("string").alias("source"))
        .agg(F.sum(greatest(size, lit(0))).alias("size"))
        .withColumn("weight", when(col("size") > 0, weight).otherwise(0.0))
    )
    total_size, total_weight = sources.selectExpr(
        "nvl(sum(size), 0)", "nvl(sum(weight), 0)"
    ).first()
    share = col("weight") / (total_weight or 1)
    rate = when(share > 0, share * float(epochs * total_size) / col("size")).otherwise(
        0.0
    )
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    source_col: str = "source",
    key_cols: tuple[str, ...] = ("doc_id", "text"),
) -> DataFrame:
    """Resample documents at the ``rates`` from ``compute_source_rates`` and shuffle them globally.

    Adds ``copy``, a zero-based copy index, and ``shuffle_key``, by which the result is sorted within
    and across partitions. Random draws depend only on ``seed`` and ``key_cols``, including nulls, so
    duplicate rows each get the same number of copies.

    The copies are shuffled once on a uniform key, so no source is concentrated in a single task.
    """
    cdf_tables = stage(_build_poisson_cdf_tables(rates))
    max_rate, mix_size = rates.selectExpr(
        "nvl(max(rate), 0)", "nvl(sum(rate * size), 0)"
    ).first()
    num_partitions = task_count(docs.sparkSession, int(mix_size))

    hashed_df = docs.drop("copy", "shuffle_key").select(
        struct("*").alias("row"),
        col(source_col).cast("string").alias("own_source"),
        xxhash64(lit(seed), *key_cols).alias("draw"),
    )
    copy_batches = (
        hashed_df.join(broadcast_if_small(cdf_tables), expr("own_source <=> source"))
        .withColumn("uniform", shiftrightunsigned("draw", 11) / 2**53)
        .selectExpr(
            "row", "draw", "fewest + size(filter(cdf, p -> p <= uniform)) AS copies"
        )
        .where("copies > 0")
        .selectExpr("*", f"explode(sequence(0, copies - 1, {_LOT})) AS lot")
    )
    if max_rate > _LOT:
        copy_batches = copy_batches.repartition(num_partitions, "draw", "lot")
    return (
        copy_batches.selectExpr(
            "*", f"explode(sequence(lot, least(lot + {_LOT}, copies) - 1)) AS copy"
        )
        .selectExpr(
            "row", "copy", "shiftrightunsigned(xxhash64(draw, copy), 1) AS shuffle_key"
        )
        # Keys are uniform, so equal-width range partitions give a global sort with no sampling pass.
        .repartitionById(
            num_partitions, expr(f"int(((shuffle_key >> 31) * {num_partitions}) >> 32)")
        )
        .sortWithinPartitions("shuffle_key")
        .select("row.*", "copy", "shuffle_key")
    )


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)), lit(list(named_weights.values()))
    )
    weight = try_element_at(weight_map.cast("map<string, double>"), col("source"))
    fallback_weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(0.0)
    return coalesce(weight, fallback_weight)


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF for counts from ``fewest`` upwards.

    Counts over nine standard deviations from the mean are too rare to sample with 53 random bits.
    Truncating them and using ratios of consecutive probabilities avoids underflow at large rates.
    """
    cumulative_window = Window.partitionBy("source").orderBy("count")
    half_width = "9 * sqrt(rate) + 12"
    return (
        rates.where("rate > 0")
        .selectExpr(
            "source", "rate", f"greatest(0, floor(rate - ({half_width}))) AS fewest"
        )
        .selectExpr(
            "*", f"explode(sequence(fewest, ceil(rate + {half_width}))) AS count"
        )
        .withColumn("log_ratio", expr("IF(count = fewest, 0, ln(rate / count))"))
        .withColumn("mass", exp(F.sum("log_ratio").over(cumulative_window)))
        .withColumn("mass_so_far", F.sum("mass").over(cumulative_window))
        .groupBy("source", "fewest")
        .agg(sort_array(collect_list("mass_so_far")).alias("sums"))
        .selectExpr(
            "source", "fewest", "transform(sums, s -> s / element_at(sums, -1)) AS cdf"
        )
    )
