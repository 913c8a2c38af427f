"""Vector codes, shards and Merkle proofs against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm import jobs, merkle_manifest, virtual_slots
from reelhouse.llm.product_codes import assign_subtrees, build_tree, compress


def _table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def _nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)


def test_whole_subtrees_go_where_every_point_would():
    random = np.random.default_rng(4)
    for spread in (3, 40, 5000):
        points = random.integers(-spread, spread, (3000, 4))
        points[500:1500] = points[0]
        entries = points[random.integers(0, 3000, 40)]  # entries may be equal: the first one serves
        tree = build_tree(points)
        start, end, entry = assign_subtrees(tree, points[tree.order], entries)
        found = np.full(len(points), -1)
        for a, b, e in zip(start, end, entry):
            assert (found[tree.order[a:b]] == -1).all()
            found[tree.order[a:b]] = e
        assert (found == _nearest(points, entries)).all()
    start, end, _ = assign_subtrees(tree, points[tree.order], np.array([[0] * 4, [90_000] * 4]))
    assert len(start) == 1 and end[0] == 3000  # one comparison serves all points


def _brute_codes(vectors: np.ndarray, n_parts: int, n_entries: int):
    points = np.floor(vectors.astype(float) * 256).astype(int).reshape(len(vectors), n_parts, -1)
    books = points[:n_entries].transpose(1, 0, 2).copy()
    for _ in range(2):
        for part, book in enumerate(books):
            nearest = _nearest(points[:, part], book)
            for entry in set(nearest):
                members = points[nearest == entry, part]
                book[entry] = members.sum(axis=0) // len(members)
    nearest = np.stack([_nearest(points[:, part], book) for part, book in enumerate(books)], axis=1)
    errors = sum(((points[:, part] - book[nearest[:, part]]) ** 2).sum(axis=1) for part, book in enumerate(books))
    return [bytes(row.astype(np.uint8)).hex() for row in nearest], errors.tolist(), books


def test_vector_codes_equal_brute_force(spark, scratch_dir):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(700, 32)).astype(np.float32)
    vectors[200:450] = vectors[7]
    labels = [None if i % 5 == 0 else i % 3 for i in range(700)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(-1, None, 1), (-2, [float("nan")] * 32, 1), (-3, [float("inf")] * 32, 1), (-4, [None] * 32, 1), (-5, [], 1), (-6, [1.0] * 3, 1)]
    _table(spark, scratch_dir, "embeddings", rows + odd, "vec_id long, embedding array<float>, label int")
    codes, errors, books = _brute_codes(vectors, 16, 64)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    by_label = {label: sum(e for e, other in zip(errors, labels) if other == label) for label in set(labels)}
    expected = [(i, codes[i], errors[i], by_label[labels[i]], digest) for i in range(700)]
    assert sorted(tuple(r) for r in jobs.compress_embeddings(spark, scratch_dir).collect()) == expected


def test_codes_of_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(2, [1e30, 0.5, 0.0]), (1, [0.0, 0.0, 0.0]), (1, [0.0, 0.0, 0.0])], "code long, error array<double>")
    codes, books = compress(rows, "code", "error", "code", n_parts=2)
    assert sorted((r.id, r.code, r.error) for r in codes.collect()) == [(1, "0000", 0), (1, "0000", 0), (2, "0200", 0)]
    assert books[0, 2].tolist() == [1 << 24, 128] and books[1, 2].tolist() == [0, 0]
    assert compress(rows.limit(0), "code", "error", "code")[0].count() == 0


def test_shards_hold_equal_bytes_and_number_their_rows(spark, scratch_dir):
    texts = [None, "", "é" * 30_000, "copy", "copy"] + ["word " * (i % 90) for i in range(3000)]
    _table(spark, scratch_dir, "documents", [(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = jobs.shard_documents(spark, scratch_dir).collect()
    assert sorted((r.doc_id, r["size"]) for r in rows) == [(i, len((t or "").encode()) + 1) for i, t in enumerate(texts)]
    places, sizes = {}, {}
    for r in rows:
        places.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] = sizes.get(r.shard, 0) + r["size"]
    assert set(places) == set(range(16)) and all(sorted(p) == list(range(len(p))) for p in places.values())
    # One text is larger than a fair share; the other shards are even.
    even = sorted(sizes.values())[:-1]
    assert even[-1] - even[0] <= 0.002 * sum(even) / 15
    assert jobs.shard_documents(spark, scratch_dir).exceptAll(spark.createDataFrame(rows, jobs.shard_documents(spark, scratch_dir).schema)).count() == 0


def test_shards_of_an_empty_table(spark, scratch_dir):
    _table(spark, scratch_dir, "documents", [], "doc_id long, text string")
    assert jobs.shard_documents(spark, scratch_dir).count() == 0


def test_editing_the_map_moves_little(spark, scratch_dir):
    loads = {slot: 1000 + slot * 37 % 500 for slot in range(virtual_slots.N_SLOTS)}
    first = virtual_slots.plan_shards(loads, 16)
    grown = virtual_slots.plan_shards(loads, 17, first)
    moved = [slot for slot in loads if first[slot] != grown[slot]]
    # Nearly all moves fill the new shard; the last few even out the others.
    assert sum(grown[slot] != 16 for slot in moved) <= 10 and len(moved) <= virtual_slots.N_SLOTS / 16
    assert virtual_slots.plan_shards(loads, 17, grown) == grown
    shrunk = virtual_slots.plan_shards(loads, 16, grown)
    assert set(shrunk) == set(range(16)) and sum(a != b for a, b in zip(grown, shrunk)) <= virtual_slots.N_SLOTS / 12
    for version, plan in enumerate((first, grown), 1):
        virtual_slots.store_map(spark, scratch_dir, plan, version)
    assert [r.shard for r in virtual_slots.read_map(spark, scratch_dir, 1).orderBy("slot").collect()] == first


def _hash(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _top(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [_hash(*digests[i : i + 3]) for i in range(0, len(digests), 3)]
    return digests[0]


def test_proofs_lead_to_the_root(spark, scratch_dir):
    sizes = {None: 5, "": 1, "a": 1, "é": 83, "z": 28, "b": 3, "c": 4}
    rows, leaves = [], {}
    for source, size in sizes.items():
        for i in range(size):
            row = (len(rows), None if i % 7 == 3 else f"line {i}\nend" if i % 2 else "one line", None if i == 2 else "en", source, i if i else None)
            rows.append(row)
            fields = [row[0], source, row[2], row[4], row[1]]
            leaves.setdefault(source, []).append(_hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)))
    _table(spark, scratch_dir, "documents", rows[::-1], "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r for r in jobs.prove_documents(spark, scratch_dir).collect()}
    subroots = {source: _top(digests) for source, digests in leaves.items()}
    root = _top([subroots[s] for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))])
    expected = [leaf for digests in leaves.values() for leaf in digests]
    assert len(found) == len(rows)
    for (doc_id, text, _, source, _), leaf in zip(rows, expected):
        r = found[doc_id]
        assert (r.leaf, r.subroot, r.root) == (leaf, subroots[source], root)
        assert r.verified == (r.folded_root == root)
        if text is None or "\n" not in text:
            assert r.verified
    changed = {r.n for r in spark.createDataFrame([(i,) for i in range(len(rows))], "n long").where(F.crc32(F.col("n").cast("string")) % 2 == 0).collect()}
    assert {i for i, r in found.items() if not r.verified} == {r[0] for r in rows if r[0] in changed and r[1] and "\n" in r[1]}


def test_proofs_of_small_tables(spark):
    schema = "id long, root string, leaf string"
    one, two = _hash("1"), _hash("2")
    for rows, root in ([], None), ([(1, "x", one)], one), ([(1, "x", one), (1, "x", one)], _hash(one, one)), ([(1, "x", one), (None, "y", two)], _hash(one, two)):
        groups = spark.createDataFrame(rows, schema).withColumnRenamed("root", "group").withColumn("root", F.lit("old"))
        proven = merkle_manifest.with_proofs(groups, "group", "id", "leaf")
        found = proven.select("root", merkle_manifest.folded(F.col("leaf"), F.col("proof")).alias("folded"), merkle_manifest.proof_digest(F.col("proof")).alias("digest")).collect()
        assert len(found) == len(rows) and all(r.root == r.folded == root for r in found)
    assert _hash(two) in {r.digest for r in found}
