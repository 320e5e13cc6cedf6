"""Near-duplicate embeddings through balanced binary codes.

Iterative quantisation learns a rotation of the principal axes under which the signs of
a vector's coordinates lose little of it. The signs are its code. Several tables each
take other bits of the codes as a key, and vectors that agree in all bits of a key are
compared by their real cosine. Keys get longer with the number of vectors, so buckets
stay small, and the number of tables follows from the recall that is asked for.

Equal vectors are compared once, however many there are. A large bucket is cut into
blocks and every pair of blocks is a step of its own, which returns counts and a few
links per vector rather than all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import scratch_path
from ..sources.files import stage
from ..sources.tables import read_table

#: Vectors that the rotations are learned from at most, about.
TRAINING_ROWS = 20_000
#: Vectors of a bucket that are compared in one step.
BLOCK_ROWS = 512


def learn_codes(sample: np.ndarray, rotations: int, steps: int = 30, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The mean of unit vectors and a matrix whose columns give one bit each: ``rotations`` times the width."""
    centre = sample.mean(0)
    x = sample - centre
    _, axes = np.linalg.eigh(x.T @ x)
    x = x @ axes
    draw = np.random.default_rng(seed)
    bits = []
    for _ in range(rotations):
        rotation = np.linalg.qr(draw.normal(size=(x.shape[1], x.shape[1])))[0]
        for _ in range(steps):
            # The rotation that brings the data closest to its present signs.
            u, _, v = np.linalg.svd(np.where(x @ rotation > 0, 1.0, -1.0).T @ x)
            rotation = (u @ v).T
        bits.append(axes @ rotation)
    return centre, np.hstack(bits)


def table_plan(rows: int, least: float, recall: float, common: float = 0.0) -> tuple[int, int]:
    """Bits of a key and number of tables for ``rows`` vectors of one label, so that a pair with cosine ``least`` meets with chance ``recall``.

    A bucket then holds about as many vectors as one step compares. ``common`` is the squared
    length of the vectors' mean. Codes are signs after the mean is subtracted, which widens the
    angle of a pair. Where even average pairs reach ``least``, no key tells close pairs from
    others, and all vectors share one bucket.
    """
    if common >= least:
        return 0, 1
    bits = max(1, math.ceil(math.log2(max(rows, 1) / BLOCK_ROWS)))
    agree = (1 - math.acos(1 - (1 - least) / (1 - common)) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def _unit(vectors: pa.Array) -> np.ndarray:
    x = np.array(vectors.to_pylist(), np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(least: float):
    """Link counts and the smallest linked vector for one pair of blocks of a bucket."""

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, block = (table[c].to_numpy() for c in ("vec_id", "copies", "block"))
        x, keys = _unit(table["embedding"]), np.array(table["keys"].to_pylist())
        i, j, t = (table[c][0].as_py() for c in ("i", "j", "table"))
        linked = x @ x.T >= least
        linked &= (block[:, None] == i) & (block[None, :] == j) | (block[:, None] == j) & (block[None, :] == i)
        np.fill_diagonal(linked, False)
        for earlier in range(t):  # a pair counts in the first table in which it meets
            linked &= keys[:, None, earlier] != keys[None, :, earlier]
        lowest = ids.copy()
        while True:
            new = np.minimum(lowest, np.where(linked, lowest, np.iinfo(np.int64).max).min(1))
            if (new == lowest).all():
                break
            lowest = new
        some = linked.any(1)
        return pa.table({"vec_id": ids[some], "n": (linked @ copies)[some], "low": lowest[some]})

    return compare


def near_vectors(vectors: DataFrame, least: float = 0.93, recall: float = 0.995) -> DataFrame:
    """One row per ``vec_id`` of (vec_id, embedding, label): n_links, component_id and kept.

    Vectors link if their labels are equal and their cosine is at least ``least``. A null label,
    and a vector that is null, empty, zero or not finite everywhere, links with nothing. Of rows
    that repeat a vec_id the largest (label, embedding) counts. ``kept`` marks the smallest
    vec_id of each component.
    """
    spark = vectors.sparkSession
    given = stage(vectors.groupBy(F.col("vec_id").cast("long")).agg(F.max(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.*"), scratch_path(spark, "vectors"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    sound = given.filter(F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda v: v != 0), F.lit(False)))
    classes = stage(sound.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), scratch_path(spark, "distinct-vectors"))

    labels = classes.groupBy("label").agg(F.count(F.lit(1)).alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("all"), F.coalesce(F.max("n"), F.lit(0)).alias("most")).first()
    count = labels["all"]
    widths = classes.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    width = widths[0]["width"] if widths else 1
    place = F.shiftrightunsigned(F.xxhash64("first_id"), 11) / F.lit(float(1 << 53))
    sample = classes.filter((F.size("embedding") == width) & (place < TRAINING_ROWS / max(count, 1))).select("embedding").toArrow()["embedding"]
    known = _unit(sample) if len(sample) else np.eye(width)
    bits, tables = table_plan(labels["most"], least, recall, float((known.mean(0) ** 2).sum()))
    model = learn_codes(known, max(1, math.ceil(bits * tables / width)))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, axes = model
        weights = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            keys = np.zeros((len(batch), tables), np.int64)
            # Vectors of another width share one bucket.
            fits = pc.equal(pc.list_value_length(batch.column("embedding")), width).to_numpy(zero_copy_only=False)
            if fits.any():
                signs = (_unit(batch.column("embedding").filter(pa.array(fits))) - centre) @ axes > 0
                keys[fits] = signs[:, : bits * tables].reshape(len(signs), tables, bits) @ weights
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))], names=[*batch.schema.names, "keys"])

    kind = lambda c: classes.schema[c].dataType.simpleString()
    keyed = classes.select(F.col("first_id").alias("vec_id"), "label", "embedding", "copies").mapInArrow(
        key, f"vec_id long, label {kind('label')}, embedding {kind('embedding')}, copies long, keys array<long>")
    keyed = stage(keyed, scratch_path(spark, "vector-keys"))
    bucket = ["label", "width", "table", "key"]
    placed = keyed.select("vec_id", "label", F.size("embedding").alias("width"), F.posexplode("keys").alias("table", "key"))
    sizes = placed.groupBy(bucket).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS))
    paired = (placed.join(sizes, bucket).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("vec_id", *bucket, "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    steps = paired.join(keyed.select("vec_id", "embedding", "copies", "keys"), "vec_id")
    found = stage(steps.groupBy(*bucket, "i", "j").applyInArrow(_compare(least), "vec_id long, n long, low long"), scratch_path(spark, "vector-links"))

    members = sound.join(classes, ["label", "embedding"]).select("vec_id", "first_id", "copies")
    links = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b"))).withColumnRenamed("node", "first_id")
    counted = members.join(links, "first_id", "left").join(groups, "first_id", "left").select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return given.select("vec_id").join(counted, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def embeddings_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return near_vectors(read_table(spark, folder, "embeddings"))
