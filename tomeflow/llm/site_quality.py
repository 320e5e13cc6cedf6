"""Quality classifier: a document's own evidence combined with what its site is like.

A logistic regression on text statistics judges each document by itself. Sites add
prior knowledge: a document from a host whose other documents are good needs less
evidence of its own. Hosts with few documents say little, so empirical Bayes shrinks
them. The share of good documents of a host is pulled towards that of the whole
corpus, and the share of a path towards that of its host. How strongly follows from
how much hosts, or paths within hosts, truly differ. All of it comes from grouped
sums, so the size of a site doesn't matter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.files import stage
from ..sources.tables import read_table
from .text_statistics import text_statistics

#: Labelled documents that the classifier is fitted on at most, taken in the order of a hash of their ids.
TRAINING_ROWS = 20_000
#: Documents' worth of prior knowledge that a site's parent gets at least and at most.
LEAST_PRIOR, MOST_PRIOR = 2.0, 1000.0


def evidence_features() -> list[Column]:
    """Statistics whose logarithms or roots a linear model can weigh."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [
        F.log1p("n_words"), F.log(chars / words), F.sqrt(F.col("n_symbols") / chars), F.sqrt(F.col("n_upper") / chars),
        F.sqrt(F.col("n_marks") / chars), F.sqrt(F.col("n_dup_lines") / words),
        F.sqrt(F.col("n_repeat_words") / words), F.sqrt(F.col("n_same_next") / words),
    ]


def fit_logistic(features: np.ndarray, good: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression, intercept last, by Newton steps on standardised features.

    Without both kinds of labels the weights are zero, apart from an intercept for the smoothed share of good rows.
    """
    width = features.shape[1]
    share = (good.sum() + 1) / (len(good) + 2)
    weights = np.append(np.zeros(width), np.log(share / (1 - share)))
    if len(np.unique(good)) < 2:
        return weights
    centre, scale = features.mean(0), np.maximum(features.std(0), 1e-6)
    x = np.c_[(features - centre) / scale, np.ones(len(features))]
    penalty = np.diag(np.append(np.full(width, ridge), 1e-6))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (good - p) - penalty @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    slopes = weights[:-1] / scale
    return np.append(slopes, weights[-1] - slopes @ centre)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _prior_strength(sites: DataFrame, parent: Column) -> Column:
    """Size of the prior by the method of moments: the less sites differ beyond chance, the larger."""
    mean = F.col("good") / F.col("n")
    chance = F.sum(parent * (1 - parent))
    seen = F.sum(F.col("n") * F.pow(mean - parent, F.lit(2)))
    # The expected value of `seen` is `chance` plus sum(n) times the true variance between sites, as a share of p(1-p).
    spread = F.greatest((seen - chance) / F.nullif(F.sum(F.col("n") * parent * (1 - parent)), F.lit(0.0)), F.lit(1e-9))
    return sites.agg(F.coalesce(F.least(F.greatest(1 / spread - 1, F.lit(LEAST_PRIOR)), F.lit(MOST_PRIOR)), F.lit(MOST_PRIOR)).alias("k")).scalar()


def site_priors(judged: DataFrame) -> DataFrame:
    """Expected share of good documents per ``host`` and ``path``, from the column ``evidence`` (0 to 1).

    Null hosts and paths are groups of their own.
    """
    spark = judged.sparkSession
    paths = stage(judged.groupBy("host", "path").agg(F.sum("evidence").alias("good"), F.count(F.lit(1)).alias("n")), scratch_path(spark, "path-quality"))
    whole = paths.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("p")).scalar()
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    k = _prior_strength(hosts, whole)
    hosts = hosts.select(F.col("host").alias("_host"), ((F.col("good") + k * whole) / (F.col("n") + k)).alias("host_share"))
    nested = stage(paths.join(hosts, paths["host"].eqNullSafe(hosts["_host"])).drop("_host"), scratch_path(spark, "host-quality"))
    k = _prior_strength(nested, F.col("host_share"))
    share = (F.col("good") + k * F.col("host_share")) / (F.col("n") + k)
    return stage(nested.select("host", "path", "host_share", share.alias("path_share"), whole.alias("corpus_share")), scratch_path(spark, "site-priors"))


def classify_quality(docs: DataFrame, labels: DataFrame, host: str, path: str, least: float = 0.5) -> DataFrame:
    """Quality of every row of ``docs`` (doc_id, text and the columns named by ``host`` and ``path``).

    ``labels`` (doc_id, quality 0 or 1) trains the document classifier; null labels are left
    out. ``quality`` is the posterior probability of a good document, ``kept`` whether it is at
    least ``least``. A null or empty text has zero counts and is judged like any other; repeated
    rows are judged alike.
    """
    spark = docs.sparkSession
    named = docs.select("doc_id", "text", F.col(host).alias("host"), F.col(path).alias("path"))
    counts = stage(text_statistics(named, ["doc_id", "host", "path"]), scratch_path(spark, "text-counts"))
    features = evidence_features()
    chosen = (labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    rows = counts.join(chosen, "doc_id").select(F.array(*features).alias("x"), F.col("quality").cast("double").alias("y")).limit(TRAINING_ROWS).toArrow()
    x = np.array(rows["x"].to_pylist(), float).reshape(-1, len(features))
    weights = fit_logistic(x, rows["y"].to_numpy())
    own = sum((float(w) * f for w, f in zip(weights, features)), F.lit(float(weights[-1])))
    judged = counts.withColumn("logit", F.greatest(F.least(own, F.lit(30.0)), F.lit(-30.0))).withColumn("evidence", 1 / (1 + F.exp(-F.col("logit"))))
    sites = site_priors(judged).withColumnsRenamed({"host": "_host", "path": "_path"})
    joined = judged.join(sites, judged["host"].eqNullSafe(sites["_host"]) & judged["path"].eqNullSafe(sites["_path"]))
    posterior = F.col("logit") + _logit(F.col("path_share")) - _logit(F.col("corpus_share"))
    return joined.select("doc_id", (1 / (1 + F.exp(-posterior))).alias("quality"), F.col("evidence").alias("document_quality"),
                         "host_share", "path_share").withColumn("kept", F.col("quality") >= least)


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with its source as the host and its language section as the path."""
    return classify_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), "source", "lang")
