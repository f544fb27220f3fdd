"""Clusters, neighbours and codes of vectors against plain versions in Python and brute force."""

import hashlib
import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from talentlens.llm import centroids, graph_search, vector_codes, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, codes int, score string, shard string"


@pytest.fixture(scope="module")
def make_vectors(spark):
    """Vectors from (vec_id, embedding, label), with further columns named like those the operators add."""
    def make(rows):
        return spark.createDataFrame([(i, v, label, "x", 1, "y", "z") for i, v, label in rows], SCHEMA)

    return make


@pytest.fixture(scope="module")
def odd_rows():
    """Random vectors, a large group of copies, ties, and rows that don't count."""
    random = np.random.default_rng(5)
    rows = [(i, random.normal(0, 0.2, 64).astype(np.float32).tolist(), i % 3 or None) for i in range(600)]
    copy = rows[7][1]
    rows += [(1000 + i, copy, 9) for i in range(200)]
    bad = [None, [], [1.0] * 63, [1.0] * 63 + [None], [math.nan] * 64, [math.inf] + [0.0] * 63]
    return rows + [(2000 + 20 * i, v, 1) for i, v in enumerate(bad)] + [(3000, [0.0] * 64, None)]


def complete(rows):
    return [(i, v, label) for i, v, label in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]


def floors(rows):
    return {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows}


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def moved(numbers, members, old):
    return [sum(column) // len(members) for column in zip(*(numbers[i] for i in members))] if members else old


def plain_clusters(numbers, k=8, rounds=10):
    first = sorted(numbers, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centres = [numbers[i] for i in first]

    def assign():
        return {i: min((squared(v, c), n) for n, c in enumerate(centres)) for i, v in numbers.items()}

    for _ in range(rounds):
        cluster = assign()
        centres = [moved(numbers, [i for i in numbers if cluster[i][1] == n], c) for n, c in enumerate(centres)]
    return assign(), centres


def written(df, path, name="embeddings"):
    df.write.parquet(os.path.join(path, f"{name}.parquet"))
    return str(path)


def test_clusters_equal_a_plain_version(spark, make_vectors, odd_rows, tmp_path):
    numbers = floors(complete(odd_rows))
    wanted, centres = plain_clusters(numbers)
    got = centroids.cluster_embeddings(spark, written(make_vectors(odd_rows), tmp_path))
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    rows = {r.vec_id: r for r in got.collect()}
    assert {i: (r.distance, r.cluster) for i, r in rows.items()} == wanted
    for r in rows.values():
        assert r.cluster_inertia == sum(d for d, n in wanted.values() if n == r.cluster)
        assert r.inertia == sum(d for d, _ in wanted.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


@pytest.mark.parametrize("high", [1, 1000, vectors.TOO_LARGE - 1])
def test_plane_products_are_exact(high):
    random = np.random.default_rng(high)
    a, b = random.integers(-high, high + 1, (2, 50, 64))
    planes = high.bit_length() + 1
    assert (centroids.products(centroids.to_planes(a, planes), centroids.to_planes(b, planes)) == (a * b).sum(axis=1)).all()
    assert (centroids.plane_sums(centroids.to_planes(a, planes)) == a.sum(axis=0)).all()


def plain_codes(numbers, rounds=4):
    parts = {i: [v[at:at + 16] for at in range(0, 64, 16)] for i, v in numbers.items()}
    books = []
    for p in range(4):
        own = {i: v[p] for i, v in parts.items()}
        book = [own[i] for i in sorted(own)[:256]]
        for _ in range(rounds):
            code = {i: min((squared(v, e), n) for n, e in enumerate(book))[1] for i, v in own.items()}
            book = [moved(own, [i for i in own if code[i] == n], e) for n, e in enumerate(book)]
        books.append(book)
    return books, {i: [min((squared(v[p], e), n) for n, e in enumerate(books[p])) for p in range(4)] for i, v in parts.items()}


def test_codes_equal_a_plain_version(spark, make_vectors, odd_rows, tmp_path):
    rows = odd_rows[300:700] + odd_rows[-7:]
    kept = complete(rows)
    books, wanted = plain_codes(floors(kept))
    label = {i: label for i, _, label in kept}
    error = {i: sum(d for d, _ in found) for i, found in wanted.items()}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    got = vector_codes.compress_embeddings(spark, written(make_vectors(rows), tmp_path))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {tuple(r) for r in got.collect()} == {
        (i, "".join(f"{n:02x}" for _, n in found), error[i], sum(e for j, e in error.items() if label[j] == label[i]), digest)
        for i, found in wanted.items()}


@pytest.mark.parametrize("width", [1, 3, 16, 20])
def test_nearest_entries_match_plain_distances(width):
    random = np.random.default_rng(width)
    parts, entries = random.integers(-5, 6, (300, width)), random.integers(-5, 6, (40, width))
    code, away = vector_codes.nearest_entries(vector_codes.transformed(parts), vector_codes.transformed(entries))
    plain = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (code == plain.argmin(axis=1)).all() and (away == plain.min(axis=1)).all()
    assert (vector_codes.restored(vector_codes.transformed(parts), width) == parts).all()


def test_rows_of_the_transform_rise_in_sequency():
    rows = vector_codes.walsh(16)
    assert ((np.diff(rows) != 0).sum(axis=1) == range(16)).all()
    assert (rows @ rows.T == 16 * np.eye(16)).all()


def best_of(rows, k=20):
    """Every query's best other rows, by brute force."""
    kept = [(i, np.array(v, np.float64)) for i, v, _ in complete(rows) if any(v)]
    ids, data = np.array([i for i, _ in kept]), np.stack([v for _, v in kept])
    out = {}
    for i, v in kept:
        if i % 20 == 0:
            score = np.zeros(len(data))
            for x, column in zip(v, data.T):
                score += x * column
            order = [n for n in np.lexsort([ids, -score]) if ids[n] != i][:k]
            out[i] = [(int(ids[n]), float(score[n])) for n in order]
    return out


def found_neighbours(df):
    out = {}
    for r in sorted(df.collect()):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def recall(found, wanted):
    assert found.keys() == wanted.keys()
    return np.mean([len(set(found[q]) & set(best)) / len(best) for q, best in wanted.items()])


def test_neighbours_among_many_copies(spark, make_vectors, odd_rows, tmp_path):
    got = graph_search.nearest_vectors(spark, written(make_vectors(odd_rows), tmp_path))
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert recall(found_neighbours(got), best_of(odd_rows)) > 0.95


def test_shards_and_blocks_find_most_neighbours_of_uneven_vectors(spark, data_root):
    """Vectors of very different lengths, where the largest inner product isn't the smallest angle."""
    table = pq.read_table(os.path.join(data_root, "sf0.1", "embeddings.parquet")).to_pydict()
    rows = [(i, [float(np.float32(x * (1 + i % 7))) for x in v], None) for i, v in zip(table["vec_id"], table["embedding"])]
    df = spark.createDataFrame([(i, v) for i, v, _ in rows], "vec_id long, embedding array<double>")
    index = graph_search.build_index(df, shard_rows=700)
    assert index.select("shard").distinct().count() == 3
    assert index.agg(F.sum(F.size("vec_ids"))).first()[0] == len(rows)
    found = graph_search.search_index(index, df.where("vec_id % 20 = 0"), 20, query_rows=40)
    assert recall(found_neighbours(found), best_of(rows)) > 0.95


@pytest.mark.parametrize("rows", [0, 1, 2])
def test_tiny_tables(spark, make_vectors, tmp_path, rows):
    folder = written(make_vectors([(20 * i, [0.5] * 64, None) for i in range(rows)]), tmp_path)
    assert [(r.cluster, r.distance) for r in centroids.cluster_embeddings(spark, folder).collect()] == [(0, 0)] * rows
    assert [(r.code, r.error) for r in vector_codes.compress_embeddings(spark, folder).collect()] == [("00000000", 0)] * rows
    assert graph_search.nearest_vectors(spark, folder).count() == (2 if rows == 2 else 0)


def test_components_too_large_for_exact_distances_are_refused():
    with pytest.raises(ValueError):
        vectors.whole_numbers(np.array([[70_000.0]]))
