"""Column statistics and features.

Whole-table statistics are one aggregate row used through scalar
subqueries (evaluated once, merged by the optimizer); per-group statistics
are aggregated per group and joined back, so no window spans the table.
Degenerate denominators (constant columns, one-row groups) give NULL or a
stated default instead of a division error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_max_scale(df: DataFrame, col: str, name: str = "min_max") -> DataFrame:
    """``(x - min) / (max - min)``; NULL when the column is constant."""
    x = F.col(col).cast("double")
    lo = df.agg(F.min(x)).scalar()
    hi = df.agg(F.max(x)).scalar()
    return df.withColumn(name, F.when(hi - lo != 0, (x - lo) / (hi - lo)))


def z_score(df: DataFrame, col: str, name: str = "z") -> DataFrame:
    """Standard score with the population deviation; NULL when it is 0."""
    x = F.col(col).cast("double")
    mu = df.agg(F.avg(x)).scalar()
    sd = df.agg(F.stddev_pop(x)).scalar()
    return df.withColumn(name, F.when(sd != 0, (x - mu) / sd))


def group_z_score(df: DataFrame, keys: Sequence[str], col: str, name: str = "z") -> DataFrame:
    """Per-group standard score with the sample deviation; 0 for one-row or constant groups."""
    keys = list(keys)
    x = F.col(col).cast("double")
    stats = df.groupBy(*[F.col(k).alias(f"_g_{k}") for k in keys]).agg(
        F.avg(x).alias("_mu"), F.stddev_samp(x).alias("_sd")
    )
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        cond = c if cond is None else cond & c
    joined = df.join(stats, cond)
    z = F.when(F.col("_sd").isNull() | (F.col("_sd") == 0), F.lit(0.0)).otherwise((x - F.col("_mu")) / F.col("_sd"))
    return joined.withColumn(name, z).drop("_mu", "_sd", *[f"_g_{k}" for k in keys])


def quantile_edges(df: DataFrame, col: str, probs: Sequence[float] = (0.25, 0.5, 0.75)):
    """Exact, linearly interpolated quantiles as a scalar array column."""
    return df.agg(F.percentile(F.col(col).cast("double"), list(probs))).scalar()


def quantile_bucket(df: DataFrame, col: str, name: str = "bucket",
                    probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Bucket ``1 + number of edges strictly below the value``; a value on an edge
    goes in the lower bucket."""
    edges = quantile_edges(df, col, probs)
    x = F.col(col).cast("double")
    bucket = F.lit(1)
    for i in range(len(probs)):
        bucket = bucket + (x > edges[i]).cast("int")
    return df.withColumn(name, bucket)


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: ``n`` and the Pearson coefficient, NULL when either column is constant."""
    a, b = F.col(x).cast("double"), F.col(y).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop(a, b).alias("_c"), F.stddev_pop(a).alias("_sa"),
        F.stddev_pop(b).alias("_sb"),
    ).select("n", F.when((F.col("_sa") > 0) & (F.col("_sb") > 0),
                         F.col("_c") / (F.col("_sa") * F.col("_sb"))).alias("correlation"))
