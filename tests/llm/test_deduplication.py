"""Exact, line and near deduplication against SQL and brute force."""

import re

import pytest
import xxhash
from llm.conftest import sql_rows
from pyspark.sql import functions as F

from talentlens.llm import components, corpus, exact_dedup, line_dedup, simhash


@pytest.mark.parametrize("job, sql", [
    (exact_dedup.find_exact_duplicates, exact_dedup.EXACT_DUPLICATES_SQL),
    (line_dedup.dedup_lines, line_dedup.SHARED_LINES_SQL),
])
def test_matches_sql(spark, odd_dir, job, sql):
    got = job(spark, odd_dir)
    assert sorted(map(tuple, got.collect())) == sql_rows(odd_dir, sql, got.columns)


def test_exact_copies_keep_the_largest_id(make_docs):
    long = "One more sentence. " * 5000
    docs = make_docs((1, long), (2, long), (3, long + "x"), (4, None), (5, ""), (6, "a"), (6, "a"), (None, "a"))
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert rows == {(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True),
                    (6, 6, 3, True), (None, 6, 3, False)}
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6]


def test_chunks_that_share_a_hash_are_told_apart(spark):
    chunks = spark.createDataFrame([(1, 1, b"t1", 0, 7, b"a"), (2, 2, b"t2", 0, 7, b"b"), (3, 3, b"t3", 0, 7, b"a")],
                                   "row long, doc_id long, text_sha256 binary, position int, hash long, digest binary")
    recipe = {r.doc_id: r.recipe for r in exact_dedup.recipes(chunks).collect()}
    assert recipe[1] == recipe[3] != recipe[2]


def test_chunks_join_to_the_text(make_docs):
    text = "Ein Satz! " * 700 + "\n" + "x" * 50_000 + " End."
    cut = make_docs((1, text)).select(F.regexp_extract_all("text", F.lit(exact_dedup.CHUNK), F.lit(0))).first()[0]
    assert "".join(cut) == text and len(cut) > 5


def test_empty_tables(make_docs):
    none = make_docs((1, "a")).where("false")
    for found in (exact_dedup.exact_duplicates(none), line_dedup.drop_shared_lines(none), simhash.near_duplicates(none)):
        assert found.count() == 0


def test_shared_lines_stay_in_the_last_document(make_docs):
    shared = "This line stands in very many of the documents."
    docs = make_docs(*[(i, f"own {i}\n \t{shared.upper()}\n{shared}\n") for i in range(5)], (9, None),
                     (10, "short\nshort"))
    rows = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs).collect()}
    assert [rows[i].n_dropped for i in range(5)] == [2, 2, 2, 2, 0]
    assert rows[0].text == "own 0\n" and rows[0].n_lines == 4
    assert (rows[9].text, rows[9].n_lines, rows[10].text) == ("", 1, "short\nshort")


def test_runs_are_compacted_and_keep_the_first_holder(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path), fanout=2)
    for doc_id in (9, 7, 5, 3, 1):
        runs.add(spark.createDataFrame([(doc_id, [b"*", None, bytes([doc_id]), b"*"])],
                                       "doc_id long, hashes array<binary>"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    rows = {bytes(r.hash): (r.n_documents, r.holder) for r in line_dedup.merged(runs.rows()).collect()}
    assert rows == {b"*": (5, 9), **{bytes([i]): (1, i) for i in (9, 7, 5, 3, 1)}}


def test_lines_are_dropped_by_row_and_for_any_kind_of_id(make_docs):
    """Also where one id has two texts."""
    shared = "This line stands in very many of the documents."
    rows = [(i, f"{shared}\nown {i}") for i in range(5)] + [(0, f"{'a line of its own that is long enough ' * 2}\n{shared}")]
    for kind in ("long", "string"):
        docs = make_docs(*rows).withColumn("doc_id", F.col("doc_id").cast(kind))
        kept = sorted(r.text for r in line_dedup.drop_shared_lines(docs).collect())
        assert kept == sorted([f"own {i}" for i in range(4)] + [rows[4][1], rows[5][1].split("\n")[0]])


def test_fingerprint_matches_its_definition():
    def by_bits(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ("", " \n", "One", "ÄB c", "a b c", "A b c d\x0be\x1cf " * 9, "x y z w " * 30_000):
        assert simhash.fingerprint(text.encode()) == by_bits(text)


def test_some_mask_leaves_out_any_three_bits():
    for turn in (0, 1):
        masks = simhash.covering_masks(3, turn)
        for a in range(64):
            for b in range(a, 64):
                for c in range(b, 64):
                    bits = 1 << a | 1 << b | 1 << c
                    assert any(not mask & bits for mask in masks)


@pytest.mark.parametrize("group_size", [4096, 3])
def test_near_links_lose_no_pair(spark, group_size):
    """Also when groups are too large to compare at once."""
    centres = [0, 0x0123456789ABCDEF, 0x7FF0F0F0F0F0F0F0]
    bits = sorted({c ^ (1 << i) ^ (1 << (i * 7 + 3) % 63) for c in centres for i in range(0, 60, 4)} | set(centres))
    links = simhash.near_links(spark.createDataFrame([(b,) for b in bits], "a long"), 3, group_size)
    root = {r.node: r.root for r in components.connected_components(links).collect()}
    part = {b: {b} for b in bits}
    for a in bits:
        for b in bits:
            if (a ^ b).bit_count() <= 3 and part[a] is not part[b]:
                joined = part[a] | part[b]
                part.update(dict.fromkeys(joined, joined))
    assert {b: root.get(b, b) for b in bits} == {b: min(part[b]) for b in bits}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    root = {r.node: r.root for r in components.connected_components(links).collect()}
    assert root == {**dict.fromkeys(range(1, 61), 0), 101: 100}


def test_near_copies_keep_the_first_document(make_docs):
    words = [f"word{i}" for i in range(3000)]
    near = " ".join([*words[:-1], "other"])
    docs = make_docs((3, " ".join(words)), (2, near), (7, "quite another text here"), (8, None), (9, " "))
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == {3: 2, 2: 2, 7: 7, 8: 8, 9: 8}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 7, 8]


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates])
def test_one_row_stays_for_each_text(make_docs, drop):
    """Whether ids are missing, repeated or shared by different texts."""
    a, b, c, d = "the first of four texts", "some other words stand here", "nobody gave this an id", "last and not least"
    docs = make_docs((1, a), (1, a), (None, a), (2, b), (2, c), (None, c), (None, d), (None, d))
    kept = drop(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, 1), (b, 2), (c, 2), (d, None)])


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates])
@pytest.mark.parametrize("written", [True, False])
def test_a_column_of_the_caller_is_no_row_key(make_docs, spark, tmp_path, drop, written):
    docs = make_docs((1, "the first of two texts"), (2, "some other words stand here"), (3, "the first of two texts"))
    docs = docs.withColumn("row_key", F.when(F.col("doc_id") < 3, 7)).withColumn("Row_Key_", F.lit("same"))
    key = None
    if written:
        docs.write.parquet(str(tmp_path / "docs"))
        docs = spark.read.parquet(str(tmp_path / "docs"))
        key = corpus.file_position(docs)
        assert key is not None
    kept = drop(docs, row_key=key)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == ["some other words stand here", "the first of two texts"]
