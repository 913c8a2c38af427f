"""Vector search against brute force, and archives against the pages they hold."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm import warc
from reelhouse.llm.vector_graph import nearest


def test_search_finds_the_nearest(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:160] = vectors[0]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(2000, None, ""), (2020, [], ""), (2040, [0.0] * 16, ""), (2060, [float("nan")] * 16, ""), (2080, [1.0, None] + [0.0] * 14, "")]
    table = spark.createDataFrame([*rows, *odd, rows[40]], "vec_id long, embedding array<float>, score string")
    found = {}
    for r in nearest(table, "vec_id", "embedding", "vec_id % 20 = 0", k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 1500, 20))
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query, ids in found.items():
        exact[query, query] = -np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(1500), -exact[query]))[:10].tolist()))
        assert len(ids) == 10 and query not in ids
    assert hits >= 0.9 * 10 * len(found)
    assert nearest(table.limit(0), "vec_id", "embedding", "true").count() == 0
    few = nearest(table.where("vec_id < 3"), "vec_id", "embedding", "vec_id = 0", k=10)
    assert sorted(r.vec_id for r in few.collect()) == [1, 2]


def test_archives_give_back_every_page(spark, scratch_dir):
    warc.register(spark)
    long_page = "<p>é</p>" * 300
    pages = [(1, "http://a.test/1", long_page), (2, "http://a.test/2", long_page), (3, None, None), (4, "http://a.test/4", "short"), (5, "http://a.test/5", "short"), (6, "http://a.test/6\r\nX: y", "a\r\n\r\nb")]
    warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1)), f"{scratch_dir}/warc", f"{scratch_dir}/repeated")
    read = spark.read.format("warc").load(f"{scratch_dir}/warc")
    found = {r.record_id: r for r in read.collect()}
    assert len(found) == 6
    assert found["<urn:page:1>"].record_type == "revisit" and found["<urn:page:1>"].refers_to == "<urn:page:2>"
    assert found["<urn:page:1>"].payload is None and found["<urn:page:1>"].payload_bytes == len(long_page.encode())
    for page_id, _, html in pages[1:]:
        record, payload = found[f"<urn:page:{page_id}>"], (html or "").encode()
        assert bytes(record.payload) == payload and record.payload_digest == f"sha1:{hashlib.sha1(payload).hexdigest()}"
    assert [r.record_id for r in read.where("record_type = 'revisit'").collect()] == ["<urn:page:1>"]
    bare = spark.read.format("warc").option("payload", "false").load(f"{scratch_dir}/warc")
    assert bare.where("payload is null").count() == 6


def test_archives_without_compression(spark, tmp_path):
    warc.register(spark)
    headers = [{"WARC-Record-ID": f"<urn:page:{i}>", "WARC-Type": "response"} for i in range(3)]
    payloads = [b"", b"a\r\n\r\nb", b"<p>" * 5000]
    packed = [warc.compressed_record(h, p) for h, p in zip(headers, payloads)]
    (tmp_path / "pages.warc").write_bytes(b"".join(map(gzip.decompress, packed)))
    (tmp_path / "empty.warc").write_bytes(b"")
    read = spark.read.format("warc").load(str(tmp_path))
    assert [bytes(r.payload) for r in read.orderBy("record_id").collect()] == payloads
    assert [bytes(r.payload) for r in read.where("record_id = '<urn:page:2>'").collect()] == payloads[2:]
    assert spark.read.format("warc").option("payload", "false").load(str(tmp_path)).where("payload is null").count() == 3
