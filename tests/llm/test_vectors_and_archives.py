"""Near-duplicate vectors against all pairs, and web archives read back in small ranges."""

import io
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tomeflow.llm import embedding_dedup, warc


def test_vectors_against_all_pairs(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(40, 24))
    x = np.vstack([centres[i % 40] + 0.15 * draw.normal(size=24) for i in range(400)] + [centres[0]] * 30).astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(1000, None, 1), (1001, [0.0] * 24, 1), (1002, [float("nan")] * 24, 1), (1003, x[0].tolist(), None), (1004, [None] * 24, 0), (1005, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(table).collect()}
    assert len(found) == len(rows) + len(odd)
    assert all(found[i].n_links == 0 and found[i].kept for i, _, _ in odd)
    unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    want = close.sum(1) - 1
    got = np.array([found[i].n_links for i in range(len(x))])
    assert (got <= want).all() and got.sum() >= 0.98 * want.sum()
    assert embedding_dedup.near_vectors(table.limit(0)).count() == 0


def test_close_vectors_meet_despite_a_common_direction():
    draw = np.random.default_rng(3)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    # Each pair shares the common direction and has cosine 0.7 + 0.3 * 0.8 = 0.94.
    own = unit(draw.normal(size=(6000, 63)))
    aside = draw.normal(size=own.shape)
    near = 0.8 * own + 0.6 * unit(aside - (aside * own).sum(1, keepdims=True) * own)
    x, y = (np.hstack([np.full((6000, 1), 0.7**0.5), 0.3**0.5 * v]) for v in (own, near))
    bits, tables = embedding_dedup.table_plan(1_000_000, 0.94, 0.995, float((x.mean(0) ** 2).sum()))
    centre, axes = embedding_dedup.learn_codes(x, -(-bits * tables // 64), steps=5)
    keys = [((v - centre) @ axes > 0)[:, : bits * tables].reshape(len(v), tables, bits) for v in (x, y)]
    assert (keys[0] == keys[1]).all(2).any(1).mean() > 0.98
    assert embedding_dedup.table_plan(1_000_000, 0.94, 0.995, 0.95) == (0, 1)


def test_archives_in_small_ranges(spark, tmp_path):
    draw = np.random.default_rng(2)
    html = [None, "", "é" * 60, "short"] + ["".join(map(chr, draw.integers(32, 9000, n))) for n in (99, 5_000, 70_000)]
    rows = [(i, None if i % 5 == 0 else f"http://x/{i}\r\nWARC-Type: y", html[i % len(html)]) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    pages = pages.withColumn("payload", F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))).withColumn("digest", F.sha2("payload", 256))
    marked = warc.mark_revisits(pages, "page_id")
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    manifest = warc.write_archives(marked.select(name("page_id").alias("record_id"), "url", "payload", "digest", name("first_id").alias("refers_to")), str(tmp_path / "archives"))
    for size in (997, 1 << 24):
        records = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(manifest, size).collect()}
        assert len(records) == 60
        for i, _, text in rows:
            data = (text or "").encode()
            first = i % len(html)
            assert records[i].payload_bytes == len(data)
            assert records[i].record_type == ("revisit" if len(data) >= 100 and i > first else "response")
            assert records[i].payload == (None if records[i].record_type == "revisit" else data)
            assert records[i].refers_to == (f"urn:page:{first}" if records[i].record_type == "revisit" else None)


def test_magic_number_inside_a_record():
    packed = lambda data: (lambda z: z.compress(data) + z.flush())(zlib.compressobj(0, zlib.DEFLATED, 31))
    record = lambda payload: warc.record_bytes("urn:a", "u", payload, "", None, "2020-01-01T00:00:00Z")
    archive = packed(record(b"one" + warc.MAGIC * 5)) + packed(record(b"two"))
    file = pa.PythonFile(io.BytesIO(archive), "r")
    for cut in range(0, len(archive), 7):
        parts = [*warc.records_in(file, len(archive), 0, cut), *warc.records_in(file, len(archive), cut, len(archive))]
        assert [p.split(b"\r\n\r\n")[2][:3] for p in parts] == [b"one", b"two"]
