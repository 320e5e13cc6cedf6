"""The pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written
and read again as the next stage's ``docs``. All stages but the last keep the columns
of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeflow.llm import jaccard_groups, language_mixture, piece_lattice, pii_boosting, source_mixing
from tomeflow.session import scratch_path
from tomeflow.sources.files import stage
from tomeflow.sources.tables import read_table


def _set_aside(docs: DataFrame, names: tuple[str, ...]) -> tuple[DataFrame, list]:
    """``docs`` with other names for columns that an operator adds, and what selects the original columns again."""
    own = {c: f"_own_{c}" for c in names if c in docs.columns}
    return docs.withColumnsRenamed(own), [F.col(own.get(c, c)).alias(c) for c in docs.columns]


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any language; missing language labels are filled in.

    Without any label there is no language to tell, and all texts with a letter stay.
    """
    languages, chances = language_mixture.learn(docs)
    if not languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    apart, columns = _set_aside(docs, ("lang_pred", "score", "lang_set"))
    found = language_mixture.identify_languages(apart, languages, chances)
    spoken = found.filter(F.col("lang_pred") != language_mixture.UNDETERMINED)
    return spoken.withColumn("lang", F.coalesce("lang", "lang_pred")).select(columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Rows whose id is null or repeats are told apart by their texts, and equal ones become one.
    """
    keyed = docs.withColumn("_key", F.col("doc_id").cast("long"))
    counts = docs.groupBy(F.col("doc_id").alias("_id")).agg(F.count(F.lit(1)).alias("n"))
    unclear = stage(counts.filter("n > 1 or _id is null").select("_id"), scratch_path(spark, "unclear-ids"))
    if not unclear.isEmpty():
        same = docs["doc_id"].eqNullSafe(unclear["_id"])
        told = docs.join(unclear, same, "left_semi").withColumn("_key", F.xxhash64("doc_id", "text")).dropDuplicates(["_key"])
        keyed = stage(keyed.join(unclear, same, "left_anti").unionByName(told), scratch_path(spark, "keyed-documents"))
    found = jaccard_groups.similar_documents(keyed.select(F.col("_key").alias("doc_id"), "text"))
    copies = stage(found.filter("doc_id <> component_id").select(F.col("doc_id").alias("_key")), scratch_path(spark, "near-copies"))
    return keyed.join(copies, "_key", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    apart, columns = _set_aside(docs, ("base_spans", "spans"))
    found = pii_boosting.find_personal_data(apart, pii_boosting.fit_judge(docs))
    text = pii_boosting.redact(F.col("text"), F.col("spans"))
    redacted = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that sources reach their target weights."""
    return source_mixing.mix_sources(docs, source_mixing.source_rates(docs), copy_column=None)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return piece_lattice.encode_documents(docs, piece_lattice.vocabulary())


STAGES = [
    ("language identification", with_language),
    ("near duplicates", without_near_copies),
    ("personal data", without_personal_data),
    ("source mixing", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is kept in the shared folder."""
    docs = read_table(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), scratch_path(spark, name.replace(" ", "-")))
    return docs
