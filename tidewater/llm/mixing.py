"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the output over
its share of the input.  Each document then draws its number of copies from a
Poisson distribution with that mean, by inverting the distribution at a uniform
value hashed from the seed and the document.  The draw needs no state, so a
lost task gives the same copies again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest mean drawn in one go; larger ones are sums of draws of at most this mean.
PART_MEAN = 16.0
#: Terms of the series for one draw.  P(X > 79) for mean 16 is below 1e-25.
TERMS = 80
#: With more sources than this, the rates are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def uniform(*values: Column) -> Column:
    """A uniform value in (0, 1), hashed from ``values``."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 11).cast("double") + 0.5) / F.lit(float(2**53))


def poisson_quantile(u: Column, mean: Column) -> Column:
    """The smallest k with P(X <= k) >= u for X ~ Poisson(mean), mean at most PART_MEAN."""

    def step(state: Column, k: Column) -> Column:
        more = state["cdf"] < u
        p = state["p"] * mean / k
        return F.struct(
            p.alias("p"),
            F.when(more, state["cdf"] + p).otherwise(state["cdf"]).alias("cdf"),
            F.when(more, k.cast("int")).otherwise(state["count"]).alias("count"),
        )

    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("cdf"), F.lit(0).alias("count"))
    terms = F.sequence(F.lit(1), F.lit(TERMS))
    return F.when(u <= F.exp(-mean), F.lit(0)).otherwise(F.aggregate(terms, start, step, lambda s: s["count"]))


def poisson_count(mean: Column, *identity: Column) -> Column:
    """Copies drawn for the row named by ``identity``; any mean of 0 or more."""
    parts = F.greatest(F.lit(1), F.ceil(mean / PART_MEAN).cast("int"))
    return F.aggregate(
        F.sequence(F.lit(1), parts),
        F.lit(0),
        lambda total, part: total + poisson_quantile(uniform(*identity, part), mean / parts),
    )


def source_weights(docs: DataFrame, weights: Mapping[str, float] | None, temperature: float) -> DataFrame:
    """One row per source: ``source``, its number of documents ``size`` and its ``weight``."""
    sizes = docs.groupBy("source").agg(F.count(F.lit(1)).alias("size"))
    if weights is None:
        return sizes.withColumn("weight", F.pow(F.col("size").cast("double"), F.lit(temperature)))
    if any(not w >= 0 for w in weights.values()):
        raise ValueError("weights must be 0 or more")
    given = F.create_map(F.lit(None).cast("string"), F.lit(0.0)) if not weights else F.create_map(
        *[F.lit(x) for name, weight in weights.items() for x in (name, float(weight))]
    )
    return sizes.withColumn("weight", F.coalesce(F.try_element_at(given, F.coalesce("source", F.lit(""))), F.lit(0.0)))


def repetition_rates(
    docs: DataFrame, weights: Mapping[str, float] | None, temperature: float, total: int | None
) -> DataFrame:
    """``source`` and ``rate``, each source's mean number of copies per document.

    Marked for broadcast only if there are at most BROADCAST_SOURCES sources.
    """
    weighted = source_weights(docs, weights, temperature)
    sums = weighted.agg(
        F.sum("weight").alias("weight"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("sources")
    ).first()
    scale = (sums["size"] if total is None else total) / sums["weight"] if sums["weight"] else 0.0
    rates = weighted.select("source", (F.col("weight") * scale / F.col("size")).alias("rate"))
    return F.broadcast(rates) if sums["sources"] <= BROADCAST_SOURCES else rates


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 0.5,
    total: int | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    copy_column: str | None = "copy",
) -> DataFrame:
    """Repeat documents so that sources meet target shares, in one global random order.

    ``weights`` maps sources to target weights; a source without one gets 0
    and leaves the mix.  Without ``weights``, a source of n documents weighs
    n ** ``temperature``, which lifts small sources.  ``total`` is the expected
    number of output rows (default: the number of input rows).

    Returns the input columns and, if ``copy_column`` is a name, the copy's
    number from 1 (in place of an input column of that name).  Rows come in
    random order: dealt to partitions, and sorted within them, by a hash of
    seed, document and copy.

    A null source is a source of its own, named "" in ``weights``.  Rows that
    share id and source draw the same number of copies.  An empty table gives
    an empty result.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != copy_column]).alias("row"),
        F.col(id_column).alias("id"),
        F.col(source_column).cast("string").alias("source"),
    )
    rates = repetition_rates(rows, weights, temperature, total).withColumnRenamed("source", "rated")
    identity = [F.lit(seed), F.col("id"), F.col("source")]
    copies = (
        rows.join(rates, F.col("source").eqNullSafe(F.col("rated")))
        .withColumn("copies", poisson_count(F.col("rate"), *identity))
        .filter("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row", "copy", F.xxhash64(*identity, F.col("copy")).alias("place"))
    )
    number = [F.col("copy").alias(copy_column)] if copy_column else []
    return copies.repartition("place").sortWithinPartitions("place").select("row.*", *number)
