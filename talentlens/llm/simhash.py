"""Near duplicates by SimHash fingerprints and covering bit masks.

Every fingerprint bit gets a vector of ``distance + 1`` bits. There is a table
for each non-zero vector v of that length, and its mask holds the bits whose
vector has an odd number of ones in common with v. However ``distance`` or fewer
bits differ, their vectors leave some v that has none in common with any of
them, so two fingerprints within the distance always agree in some table.

Fingerprints that agree in a table are compared within one task. A group too
large for that is split by further masks with other vectors. Two rounds of masks
leave about 14 of 64 bits free, which bounds a group whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm.components import connected_components
from talentlens.llm.corpus import id_and_text, read_documents, with_row_keys, without_rows
from talentlens.session import checkpointed

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Fingerprints that one task compares with each other.
GROUP_SIZE = 4096

_BLOCK = 1 << 16


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text's word shingles, repeats included."""
    import xxhash

    found = text.lower().split()  # on bytes, both know ASCII only
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(min(words, len(found))))))
    total = max(1, len(found) - words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", total)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, _BLOCK):
        part = hashes[at:at + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint``, the 64 bits as a signed long."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(text, words) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": bits.view(np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (id_and_text(docs).withColumn("text", F.col("text").cast("binary"))
            .mapInPandas(run, f"doc_id {kind}, fingerprint long"))


def covering_masks(distance: int = MAX_DISTANCE, turn: int = 0) -> list[int]:
    """Masks of which one leaves out any ``distance`` of the 64 bits.

    Each ``turn`` gives the bits their vectors in another order.
    """
    vectors = (1 << (distance + 1)) - 1
    order = np.random.default_rng(turn).permutation(64) if turn else range(64)
    of_bit = [1 + int(i) % vectors for i in order]
    return [sum(1 << bit for bit in range(64) if (of_bit[bit] & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def linked_groups(bits: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links from each of the distinct fingerprints to the first of its component."""
    rest = bits
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        reached = [first]
        while reached and len(rest):
            near = np.bitwise_count((rest ^ reached.pop()).view(np.uint64)) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                reached.extend(found)
                yield from zip(found.tolist(), repeat(int(first)))


def compare_groups(keyed: DataFrame, distance: int, group_size: int = GROUP_SIZE) -> DataFrame:
    """Links ``a, b`` between the fingerprints ``a`` of each ``group``.

    Rows of groups over ``group_size`` come back with ``compared`` false. A task
    reads its groups one after another and holds one of them at a time.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def uncompared(rows: pd.DataFrame) -> pd.DataFrame:
            return rows.assign(b=rows["a"], compared=False)

        def compare(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            groups, bits = rows["group"].to_numpy(), rows["a"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(rows)]
            links: list[tuple[int, int]] = []
            for start, end in zip(edges, edges[1:]):
                if end - start > group_size:
                    yield uncompared(rows.iloc[start:end])
                elif end - start > 1:
                    links += linked_groups(bits[start:end], distance)
            if links:
                a, b = zip(*links)
                yield pd.DataFrame({"group": 0, "a": a, "b": b, "compared": True})

        held, passed = None, None  # the rows of the last group so far; a group too large to hold
        for batch in batches:
            if passed is not None:
                more = batch["group"] == passed
                yield uncompared(batch[more])
                batch = batch[~more]
            rows = batch if held is None else pd.concat([held, batch])
            if rows.empty:
                continue
            last = rows["group"].iloc[-1]
            whole = int((rows["group"].to_numpy() != last).sum())
            yield from compare(rows.iloc[:whole])
            held = rows.iloc[whole:]
            if len(held) > group_size:
                yield uncompared(held)
                held, passed = None, last
        if held is not None:
            yield from compare(held)

    return (keyed.repartition("group").sortWithinPartitions("group")
            .mapInPandas(run, "group long, a long, b long, compared boolean"))


def near_links(bits: DataFrame, distance: int = MAX_DISTANCE, group_size: int = GROUP_SIZE) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints ``a`` within ``distance``.

    Between the members of a component there may be fewer links than pairs, but
    never so few that it falls apart.
    """
    todo, found, turn = bits.select(F.lit(0).cast("long").alias("group"), "a"), [], 0
    while True:
        keys = [F.xxhash64("group", F.lit(i), F.col("a").bitwiseAND(F.lit(_signed(mask))))
                for i, mask in enumerate(covering_masks(distance, turn))]
        out = checkpointed(compare_groups(todo.select(F.explode(F.array(*keys)).alias("group"), "a"),
                                          distance, group_size))
        found.append(out.where("compared").select("a", "b"))
        todo = out.where("NOT compared").select("group", "a")
        if todo.isEmpty():
            return reduce(DataFrame.unionByName, found)
        turn += 1


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id``, one row per document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked,
    and ``component_id`` is the smallest ``doc_id`` that links lead to. Texts
    without a word, null ones too, have fingerprint zero and are linked like any
    other. Repeated rows stay repeated.
    """
    marked = checkpointed(fingerprints(docs, words))
    roots = connected_components(near_links(marked.select(F.col("fingerprint").alias("a")).distinct(), distance))
    rooted = (marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
              .join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(first, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                         row_key: Column | None = None) -> DataFrame:
    """``docs`` with the first row of every component, columns unchanged.

    It is the one with the smallest ``doc_id``. Rows without an id come last, and
    those with the same one are told apart by ``row_key`` (see :func:`with_row_keys`).
    """
    keyed, key = with_row_keys(docs, row_key)
    rows = keyed.select(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", key).alias("doc_id"), "text")
    copies = near_duplicates(rows, words, distance).where("doc_id > component_id")
    return without_rows(keyed, copies.select(f"doc_id.{key}"), key)


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it is in."""
    return near_duplicates(read_documents(spark, tables_dir))
