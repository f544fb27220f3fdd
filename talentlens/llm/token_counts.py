"""Token counts that follow edits without encoding a text again.

A text is cut after white space into leaves of about 2,000 characters. A
segment tree holds the token count of every leaf and the sums above them; its
root is the count of the whole text. An edit changes the leaves that hold it
and the characters beside it, which may become part of other words. Only these
leaves are encoded again, then the sums above them are put right.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm.corpus import read_documents
from talentlens.llm.pii import find_pii
from talentlens.llm.tokens import WordEncoder, tokenizer_path, word_encoder

LEAF_CHARS = 2000
EDITS = "array<struct<start:int,end:int,replacement:string>>"
_SPACE = re.compile(r"[ \t-\r]")


def leaf_ends(text: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """Where the leaves of ``text`` end, each just after white space."""
    ends, at = [], 0
    while at < len(text):
        found = _SPACE.search(text, min(at + leaf_chars, len(text)) - 1)
        at = found.end() if found else len(text)
        ends.append(at)
    return ends or [0]


def tree_of(counts: list[int]) -> list[int]:
    """Segment tree of sums: node i holds nodes 2i and 2i + 1, the root is node 1."""
    tree = [0] * len(counts) + counts
    for i in range(len(counts) - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return tree


def apply_edits(text: str, ends: list[int], tree: list[int], edits: list[tuple[int, int, str]],
                encoder: WordEncoder) -> tuple[str, list[int], list[int], int]:
    """The edited text, its leaves and tree, and how many characters were encoded.

    ``edits`` are (start, end, replacement) in characters of the old text, in
    order and without overlap. Leaves joined by an edit become one, followed by
    empty ones, so the tree keeps its shape.
    """
    size, last = len(ends), len(ends) - 1
    regions: list[list] = []  # first leaf, last leaf, edits
    for start, end, new in edits:
        first = min(bisect_right(ends, max(0, start - 1)), last)
        final = min(bisect_right(ends, end), last)
        if regions and first <= regions[-1][1]:
            regions[-1][1] = max(regions[-1][1], final)
            regions[-1][2].append((start, end, new))
        else:
            regions.append([first, final, [(start, end, new)]])

    out, new_ends, tree, at, shift = [], list(ends), list(tree), 0, 0
    changed, next_leaf = [], 0
    for first, final, inside in regions:
        begin = ends[first - 1] if first else 0
        out.append(text[at:begin])
        new_ends[next_leaf:first] = [e + shift for e in ends[next_leaf:first]]
        parts, at = [], begin
        for start, end, new in inside:
            parts += [text[at:start], new]
            at = end
        parts.append(text[at:ends[final]])
        at = ends[final]
        changed.append("".join(parts))
        shift += len(changed[-1]) - (at - begin)
        new_ends[first:final + 1] = [at + shift] * (final - first + 1)
        out.append(changed[-1])
        next_leaf = final + 1
    out.append(text[at:])
    new_ends[next_leaf:] = [e + shift for e in ends[next_leaf:]]

    counts = encoder.count([c.encode() for c in changed])
    for (first, final, _), count in zip(regions, counts):
        for leaf in range(first, final + 1):
            change = (count if leaf == first else 0) - tree[size + leaf]
            node = size + leaf
            while node:
                tree[node] += change
                node //= 2
    return "".join(out), new_ends, tree, sum(map(len, changed))


def count_tokens(docs: DataFrame, tokenizer: str, edits: Column | None = None) -> DataFrame:
    """``doc_id, text, edits, n_tokens, leaf_ends, tree`` of every document.

    An empty or null text has no tokens. Keep the result to count edited
    versions by :func:`recount_tokens`, with ``edits`` given here or set later.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            ends = [leaf_ends(text) for text in batch["text"]]
            leaves = [text[a:b].encode() for text, e in zip(batch["text"], ends) for a, b in zip([0, *e], e)]
            counts = iter(encoder.count(leaves))
            trees = [tree_of([next(counts) for _ in e]) for e in ends]
            yield batch.assign(n_tokens=[t[1] for t in trees], leaf_ends=ends, tree=trees)

    kind = docs.schema["doc_id"].dataType.simpleString()
    wanted = (F.lit(None) if edits is None else edits).cast(EDITS).alias("edits")
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), wanted).mapInPandas(
        count, f"doc_id {kind}, text string, edits {EDITS}, n_tokens long, leaf_ends array<int>, tree array<int>")


def recount_tokens(counted: DataFrame, tokenizer: str) -> DataFrame:
    """Counted documents after the edits in their column ``edits``.

    ``edits`` is an array of (start, end, replacement) in code points of the
    text, in order and without overlap; null or empty leaves a document as it
    is. Adds ``n_tokens_before`` and ``n_encoded``, the number of characters
    encoded again.
    """
    def recount(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                edits = [] if row.edits is None else [(e["start"], e["end"], e["replacement"]) for e in row.edits]
                text, ends, tree, encoded = apply_edits(
                    row.text, list(row.leaf_ends), list(row.tree), edits, encoder)
                rows.append((row.doc_id, text, row.n_tokens, tree[1], ends, tree, encoded))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "n_tokens_before", "n_tokens", "leaf_ends", "tree",
                                              "n_encoded"])

    kind = counted.schema["doc_id"].dataType.simpleString()
    return counted.mapInPandas(recount, f"doc_id {kind}, text string, n_tokens_before long, n_tokens long, "
                                        "leaf_ends array<int>, tree array<int>, n_encoded long")


def recount_after_redaction(spark: SparkSession, tables_dir: str, tokenizer_folder: str | None = None,
                            placeholder: str = "[email]") -> DataFrame:
    """Token counts of every document before and after e-mail addresses are replaced."""
    path = tokenizer_path(tokenizer_folder)
    found = find_pii(read_documents(spark, tables_dir), ["email"])
    edits = F.transform("spans", lambda s: F.struct(s["start"], s["end"], F.lit(placeholder)))
    return recount_tokens(count_tokens(found, path, edits), path).select(
        "doc_id", "n_tokens_before", "n_tokens", "n_encoded")
