"""Token ids, packing, recounts, shards, the quality model and the pipeline."""

import os
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentlens.llm import packing, quality, sharding, token_counts, tokens

TEXTS = ["", "  ", "İstanbul ΣΑΣ. it's don't IT'S we'LL <|endoftext|>x <|ENDoftext|> x́ ́b\x1cc\x85d 123 ４5",
         "a×b÷c ÀÉÎÕÜ ßẞ ÿŸ ²³ ªº µ ¿Qué? «x» nbsp 日本語 テスト", "word " * 30_000]


@pytest.fixture(scope="module")
def reference(tokenizer):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer)
    return lambda text: whole.encode(text, add_special_tokens=False).ids


def test_ids_equal_those_of_whole_texts(tokenizer, reference):
    random = Random(3)
    texts = TEXTS + ["".join(random.choices("abstrveldmABST'’.,!?0129éÉßÜñ÷×<|>_-\"/ \n\tſK", k=60)) for _ in range(2000)]
    encoder = tokens.WordEncoder(tokenizer)
    texts_utf8 = [t.encode() for t in texts]
    assert [ids.tolist() for ids in encoder.encode(texts_utf8)] == [reference(t) for t in texts]
    assert encoder.count(texts_utf8) == [len(reference(t)) for t in texts]


def test_packed_sequences_hold_every_document(make_docs, tokenizer, reference):
    docs = make_docs(*enumerate(TEXTS * 3), (99, None))
    rows = packing.pack_pieces(packing.token_pieces(docs, tokenizer, length=512), 512).toPandas()
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = [i for data in pieces["ids"] for i in np.frombuffer(data, "<u4").tolist()]
        assert ids == reference((TEXTS * 3 + [""] * 99)[doc_id]) + [1]
    for _, inside in rows.sort_values("offset").groupby("sequence_id"):
        ends = inside["length"].cumsum()
        assert inside["offset"].tolist() == [0, *ends[:-1]] and ends.max() <= 512


def test_each_piece_goes_where_the_squares_stay_smallest():
    random, free = Random(4), 50
    sequences, gaps = packing.OpenSequences(free), {}
    for _ in range(600):
        length = random.randint(1, free)

        def squares(gap):
            after = Counter(g for g in gaps.values() if g)
            after.subtract([gap] if gap < free else [])
            after.update([gap - length] if gap > length else [])
            return sum(n * n for n in after.values())

        choices = [g for g in {*gaps.values(), free} if g >= length]
        best = min(map(squares, choices))
        expected = {g for g in choices if squares(g) == best}
        sequence, offset = sequences.place(length)
        gap = gaps.get(sequence, free)
        assert gap in expected and offset == free - gap
        gaps[sequence] = gap - length


def test_recounts_equal_new_counts(tokenizer, reference):
    random, encoder, letters = Random(2), tokens.WordEncoder(tokenizer), "ab c\n'sé 1!"
    for _ in range(800):
        text = "".join(random.choices(letters, k=random.randint(0, 60)))
        ends = token_counts.leaf_ends(text, random.choice([1, 3, 8, 50]))
        tree = token_counts.tree_of(encoder.count([text[a:b].encode() for a, b in zip([0, *ends], ends)]))
        for _ in range(2):
            cuts = sorted(random.choices(range(len(text) + 1), k=2 * random.randint(0, 3)))
            edits = [(a, b, "".join(random.choices(letters, k=random.randint(0, 4)))) for a, b in zip(cuts[::2], cuts[1::2])]
            wanted = text
            for start, end, new in reversed(edits):
                wanted = wanted[:start] + new + wanted[end:]
            text, ends, tree, _ = token_counts.apply_edits(text, ends, tree, edits, encoder)
            assert text == wanted and tree[1] == len(reference(text))


def test_only_edited_parts_are_encoded_again(make_docs, tokenizer):
    docs = make_docs((1, "word " * 30_000), (2, None))
    edit = F.when(F.col("doc_id") == 1, F.array(F.struct(F.lit(50_000), F.lit(50_004), F.lit("two words"))))
    rows = {r.doc_id: r for r in token_counts.recount_tokens(token_counts.count_tokens(docs, tokenizer, edit), tokenizer).collect()}
    assert (rows[1].n_tokens_before, rows[1].n_tokens) == (30_000, 30_001) and 0 < rows[1].n_encoded < 5000
    assert (rows[2].n_tokens, rows[2].n_encoded) == (0, 0)


def test_shards_are_even_and_stay_when_one_goes():
    names = [f"s{i}" for i in range(20)]
    whole = sharding.lookup_table(names, 10_007)
    assert max(Counter(whole).values()) - min(Counter(whole).values()) <= 1
    fewer = sharding.lookup_table(names[:-1], 10_007)
    moved = sum(a != b for a, b in zip(whole, fewer) if a != 19)
    assert moved < 0.1 * len(whole)
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            sharding.lookup_table(bad, 101)
    for size in (1, 64, 1000):
        with pytest.raises(ValueError):
            sharding.lookup_table(["a"], size)


def test_every_row_gets_a_shard(make_docs):
    rows = sharding.assign_shards(make_docs((1, "a"), (1, "b"), (2, None), (None, "c"), (None, "d")), ["x", "y", "z"]).collect()
    assert len(rows) == 5 and len({r.shard for r in rows if r.doc_id == 1}) == 1


def test_quality_on_held_out_documents(spark, make_docs):
    """Good documents vary their words, bad ones carry signs or repeat one word."""
    random = Random(6)
    words = ["river", "stone", "walks", "under", "green", "light", "seven", "house", "never", "small", "quiet", "morning"]
    texts = [" ".join(random.choices(words, k=40)) for _ in range(400)]
    texts = [t if i % 2 else t.replace(" ", "$$ ") if i % 4 else f"{t.split()[0]} " * 40 for i, t in enumerate(texts)]
    docs = make_docs(*enumerate(texts), (1000, None))
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(1, None), (5000, 1)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", quality.quality_score(spark, model).alias("score")).collect()}
    assert np.mean([(scores[i] >= 0.5) == i % 2 for i in range(300, 400)]) > 0.95
    assert 0 <= scores[1000] <= 1
    assert 0.5 <= model.network.temperature <= 10


def test_quality_without_two_kinds_of_labels(spark, make_docs):
    docs = make_docs((1, "a b"), (2, ""))
    for rows, score in (([], 0.5), ([(1, 1)], 1.0)):
        model = quality.fit_quality(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
        assert {r[0] for r in docs.select(quality.quality_score(spark, model)).collect()} == {score}


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, odd_dir, tmp_path):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns, sizes = docs.columns, [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd_dir).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        if number < 4:
            assert docs.columns == columns, name
            sizes.append(docs.count())
    raw, good, distinct, unlike, clean = sizes
    assert raw > good > distinct >= unlike > clean > raw / 2  # exact copies may leave no near ones
    assert docs.select("doc_id").distinct().count() == sizes[-1]
