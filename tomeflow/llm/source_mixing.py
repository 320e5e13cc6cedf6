"""Mixing sources to target weights by Poisson replication.

A source that should make up the share ``w`` of the mixture and holds ``size`` of
``total`` characters is repeated ``w * total * epochs / size`` times on average.
Each document draws how often it appears from a Poisson distribution with that
mean: a hash of its id and the seed gives a number between 0 and 1, and the
inverse distribution turns it into a count. So documents are independent of each
other, a rerun or a recomputed task draws the same counts, and no source has to
be gathered or sorted. The copies are then dealt out and ordered by another hash.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.files import stage
from ..sources.tables import read_table


#: Largest rate that one draw is made for.
PART_RATE = 50


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 0.7, epochs: float = 1.0) -> DataFrame:
    """Mean number of repetitions (``rate``) per source, a null source being one of its own.

    ``weights`` are target shares of characters; a source that isn't named gets none.
    Without them a source's share follows its size to the power ``temperature``, which
    gives small sources more than they hold. Sources without any text have rate 0.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(temperature))
    else:
        weight = F.lit(0.0)
        for source, share in weights.items():
            weight = F.when(F.col("source") == source, F.lit(float(share))).otherwise(weight)
    sizes = stage(sizes.withColumn("weight", weight), scratch_path(docs.sparkSession, "source-sizes"))
    totals = sizes.filter("size > 0").agg(F.sum("size").alias("size"), F.sum("weight").alias("weight"))
    total = lambda c: totals.select(c).scalar()
    rate = F.coalesce(epochs * total("size") * F.col("weight") / F.nullif(total("weight"), F.lit(0.0)) / F.nullif("size", F.lit(0.0)), F.lit(0.0))
    return stage(sizes.select("source", rate.alias("rate")), scratch_path(docs.sparkSession, "source-rates"))


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities for 0, 1, 2 ... as an array, until the rest is below double precision.

    Terms are built from logarithms, so a large mean doesn't underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log_term"), F.array(F.exp(-rate)).alias("steps"))

    def grow(state: Column, k: Column) -> Column:
        term = state["log_term"] + F.log(rate) - F.log(k)
        return F.struct(term.alias("log_term"), F.concat(state["steps"], F.array(F.element_at(state["steps"], -1) + F.exp(term))).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, grow, lambda s: s["steps"])).otherwise(F.array(F.lit(1.0)))


def _copies(parts: Column, steps: Column, seed: int) -> Column:
    """How often a row is repeated: a sum of one hashed Poisson draw for each part of its rate."""
    def draw(part: Column) -> Column:
        return (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed) + (part - 1) * 1_000_003), 11) + F.lit(0.5)) / F.lit(float(1 << 53))

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda copies, part: copies + F.size(F.filter(steps, lambda step: step <= draw(part))))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 17, copy_column: str | None = "copy") -> DataFrame:
    """Repeat the rows of ``docs`` by the ``rates`` (source, rate) of their sources, in random order.

    Adds ``copy_column``, from 1, in place of one of that name; with None it isn't added. All
    other columns of ``docs`` stay. Rows that repeat a doc_id draw the
    same count; a null id draws like any other value. Sources without a rate disappear.
    """
    # A sum of Poisson draws is a Poisson draw, so large rates are dealt in parts.
    parts = F.greatest(F.ceil(F.col("rate") / PART_RATE), F.lit(1)).cast("int")
    steps = stage(rates.select(F.col("source").alias("_source"), parts.alias("_parts"), poisson_steps(F.col("rate") / parts).alias("_steps")), scratch_path(docs.sparkSession, "repetition-steps"))
    copies = _copies(F.col("_parts"), F.col("_steps"), seed)
    repeated = (docs.join(steps, docs["source"].eqNullSafe(steps["_source"]))
                .withColumn("_copies", copies).filter("_copies > 0")
                .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))))
    place = F.xxhash64("doc_id", "_copy", F.lit(seed + 1))
    number = [F.col("_copy").alias(copy_column)] if copy_column else []
    return (repeated.select(*[c for c in docs.columns if c != copy_column], *number, place.alias("_place"))
            .repartition("_place").sortWithinPartitions("_place").drop("_place"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, mixed so that small sources weigh more than their size."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, source_rates(docs))
