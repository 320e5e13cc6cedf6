"""Quality rules: robust multivariate outliers among the statistics of texts.

Two fixed rules drop very short and very repetitive documents. The rest are
judged by how unusual their statistics are for their language and source. Each
such group gets a minimum-covariance-determinant estimate: the mean and
covariance of the ``share`` of its documents that lie closest to the centre, so
junk cannot shift the estimate. A document is dropped when its squared
Mahalanobis distance to its group exceeds ``cutoff``.

The estimate comes from concentration steps over all rows. One step puts every
document into a narrow band of distances and sums the moments per group and
band. These sums are few, whatever the size of a group, and the bands closest to
the centre give the next mean and covariance. No group is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.files import stage
from ..sources.tables import read_table
from .text_statistics import text_statistics

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Standard deviations below these count as these, so that a value that nearly all texts share rejects no text that is slightly off.
SPREAD_FLOORS = {"log_words": 0.5, "log_word_length": 0.12, "symbols": 0.06, "capitals": 0.06, "marks": 0.06, "duplicate_lines": 0.1, "stutter": 0.06}
FEATURES = list(SPREAD_FLOORS)
#: Squared distance that one in a thousand normally distributed documents exceeds: the 0.999 quantile of the chi-square distribution with a degree of freedom per feature.
CUTOFF = 24.32
#: Bands per unit of log distance.
BANDS = 8


def statistic_vector() -> list[Column]:
    """Transformed statistics. Square roots and logarithms bring the counts of clean text close to a normal shape."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return [
        F.log1p("n_words").alias("log_words"),
        F.log(chars / words).alias("log_word_length"),
        F.sqrt(F.col("n_symbols") / chars).alias("symbols"),
        F.sqrt(F.col("n_upper") / chars).alias("capitals"),
        F.sqrt(F.col("n_marks") / chars).alias("marks"),
        F.sqrt(F.col("n_dup_lines") / words).alias("duplicate_lines"),
        F.sqrt(F.col("n_same_next") / words).alias("stutter"),
    ]


def _distance(features: Sequence[str]) -> Column:
    """Squared Mahalanobis distance under the group's ``centre`` and flat ``precision`` matrix."""
    off = [F.col(f) - F.col("centre")[i] for i, f in enumerate(features)]
    n = len(features)
    return sum(((1 if i == j else 2) * F.col("precision")[i * n + j] * off[i] * off[j] for i in range(n) for j in range(i, n)), F.lit(0.0))


def _concentrate(share: float, floors: np.ndarray):
    n = len(floors)
    upper = [(i, j) for i in range(n) for j in range(i, n)]

    def step(key: tuple, bands: pd.DataFrame) -> pd.DataFrame:
        bands = bands.sort_values("band")
        closest = np.searchsorted(bands.n.cumsum().to_numpy(), share * bands.n.sum()) + 1
        sums = bands.iloc[:closest]
        count = sums.n.sum()
        centre = np.array([sums[f"s{i}"].sum() for i in range(n)]) / count
        spread = np.zeros((n, n))
        for i, j in upper:
            spread[i, j] = spread[j, i] = sums[f"s{i}_{j}"].sum() / count - centre[i] * centre[j]
        spread[np.diag_indices(n)] = np.maximum(np.diag(spread), 0)
        # The closest documents understate the spread; a floor keeps the matrix invertible.
        spread = spread / share + np.diag(floors**2)
        return pd.DataFrame({"lang": [key[0]], "source": [key[1]], "centre": [centre.tolist()], "precision": [np.linalg.inv(spread).ravel().tolist()]})

    return step


def robust_estimates(vectors: DataFrame, features: Sequence[str], floors: Sequence[float],
                     share: float = 0.75, steps: int = 3) -> DataFrame:
    """Centre and inverse covariance of ``features`` per ``lang`` and ``source`` (null is a group of its own)."""
    n = len(features)
    start = vectors.groupBy("lang", "source").agg(
        F.array(*[F.percentile_approx(f, 0.5, 1000) for f in features]).alias("centre"))
    flat = [F.lit(1.0 / floors[i] ** 2 if i == j else 0.0) for i in range(n) for j in range(n)]
    estimates = start.withColumn("precision", F.array(*flat)).checkpoint()
    moments = [F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f"s{i}") for i, f in enumerate(features)]]
    moments += [F.sum(F.col(features[i]) * F.col(features[j])).alias(f"s{i}_{j}") for i in range(n) for j in range(i, n)]
    for _ in range(steps):
        band = F.floor(BANDS * F.log(_distance(features) + F.lit(1e-3))).alias("band")
        bands = with_estimates(vectors, estimates).groupBy("lang", "source", band).agg(*moments)
        estimates = bands.groupBy("lang", "source").applyInPandas(
            _concentrate(share, np.array(floors)), "lang string, source string, centre array<double>, precision array<double>").checkpoint()
    return estimates


def with_estimates(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """Attach each row's group estimate; null languages and sources match each other."""
    right = estimates.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    return vectors.join(right, vectors["lang"].eqNullSafe(right["_lang"]) & vectors["source"].eqNullSafe(right["_source"])).drop("_lang", "_source")


def quality_verdicts(docs: DataFrame, share: float = 0.75, steps: int = 3, cutoff: float = CUTOFF) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang, source) with its counts and verdict.

    ``base_failed`` marks documents under ``MIN_WORDS`` words or with more than
    ``MAX_REPEATED_PERCENT`` percent of their words in repeated windows; ``kept``
    is false for those and for outliers. Null and empty texts have no words and
    fail. A group of one document has no spread of its own and is judged by the
    floors alone. Repeated rows are judged alike, each by itself.
    """
    spark = docs.sparkSession
    counts = stage(text_statistics(docs, ["doc_id", "lang", "source"]), scratch_path(spark, "text-counts"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    vectors = counts.select("*", failed.alias("base_failed"), *statistic_vector())
    sound = vectors.filter(~F.col("base_failed"))
    estimates = robust_estimates(sound, FEATURES, list(SPREAD_FLOORS.values()), share, steps)
    judged = with_estimates(sound, estimates).withColumn("distance", _distance(FEATURES))
    rest = vectors.filter("base_failed").withColumn("distance", F.lit(None).cast("double"))
    columns = [*counts.columns, "base_failed", "distance"]
    return judged.select(columns).unionByName(rest.select(columns)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= cutoff))


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the quality rules on every document."""
    verdicts = quality_verdicts(read_table(spark, folder, "documents"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
