"""Finding benchmark items in documents, edited ones too.

With at most k edits, at least one of k + 1 pieces of an item survives as it was
written. An Aho-Corasick automaton finds every piece in one pass over a text.
Many pieces are common phrases, so ever larger parts of the item around a hit are
looked at first. Where they fit, Myers' bit-parallel algorithm measures how many
edits the text is away from the whole item. A document that only shares a phrase
with an item stays clean.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm.corpus import id_and_text, read_documents

# Edits allowed per character of an item.
ERROR_RATE = 0.08

# Shorter items, such as "yes", stand in texts that have nothing to do with the benchmark.
MIN_ITEM_CHARS = 8

# Characters of benchmark text that tasks look for in one pass over the documents.
BLOCK_CHARS = 4_000_000

_SPACES = "\t\n\x0b\f\r\xa0"
_RUN_OF_SPACES = re.compile("  +")


def folded(text: str) -> str:
    """Lower case with plain spaces, every character in its old place."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    for space in _SPACES:
        lower = lower.replace(space, " ")
    return lower


def single_spaced(text: str) -> str:
    return _RUN_OF_SPACES.sub(" ", text)


def places_in(text: str) -> list[int]:
    """Where in ``text`` each character of ``single_spaced(text)`` stands."""
    return [at for at, c in enumerate(text) if c != " " or not at or text[at - 1] != " "]


def closest_end(pattern: str, text: str, anchored: bool = False) -> tuple[int, int]:
    """Fewest edits between ``pattern`` and a part of ``text``, and where it ends.

    An anchored part starts with the text. Bit i of the words below stands for
    the first i + 1 characters of the pattern.
    """
    last, full = 1 << (len(pattern) - 1), (1 << len(pattern)) - 1
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        places[c] |= 1 << i
    up, down, edits = full, 0, len(pattern)  # the edits grow or fall from one prefix to the next
    best, end = edits, 0
    for at, c in enumerate(text, 1):
        same = places.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        grow, fall = (down | ~(diagonal | up)) & full, up & diagonal
        edits += bool(grow & last) - bool(fall & last)
        if edits < best:
            best, end = edits, at
        grow, fall = (grow << 1 | anchored) & full, (fall << 1) & full
        up, down = (fall | ~(same | down | grow)) & full, grow & (same | down)
    return best, end


def copies_in(pattern: str, edits: int, text: str, low: int, high: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, edits) of the copies of ``pattern`` in a part of ``text``, none over another.

    A pattern too short to allow edits must stand there as whole words.
    """
    parts = [(low, min(high, len(text)))]
    while parts:
        low, high = parts.pop()
        if high - low < len(pattern) - edits:
            continue
        found, end = closest_end(pattern, text[low:high])
        if found > edits:
            continue
        _, length = closest_end(pattern[::-1], text[low:low + end][::-1], anchored=True)
        start, end = low + end - length, low + end
        if edits or not (_inside_word(text, start) or _inside_word(text, end)):
            yield start, end, found
        parts += [(end, high), (low, start)]


def _inside_word(text: str, at: int) -> bool:
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


class Piece(NamedTuple):
    """A piece of an item and the parts of the item around it, the smallest first.

    The k + 1 pieces are halved again and again, down to two or three. In a copy with
    at most k edits one half has fewer edits than pieces, one half of that again, and in
    the end a piece is unchanged. Of the halves of its neighbours at least one is, too.
    """

    start: int
    end: int
    edits: int  # allowed in the smallest part
    halves: tuple[tuple[int, int], ...]  # of the other pieces in it
    parts: tuple[tuple[int, int, int], ...]  # start, end, allowed edits


def _divided(spans: list[tuple[int, int]], parts: tuple = ()) -> Iterator[Piece]:
    if len(spans) > 3:
        for half in (spans[:len(spans) // 2], spans[len(spans) // 2:]):
            yield from _divided(half, ((half[0][0], half[-1][1], len(half) - 1), *parts))
        return
    for own in spans:
        halves = [half for low, high in spans if (low, high) != own for half in ((low, (low + high) // 2), ((low + high) // 2, high))]
        yield Piece(*own, len(spans) - 1, tuple(halves), parts)


@lru_cache(maxsize=10_000)
def pieces_of(length: int, edits: int) -> tuple[Piece, ...]:
    """The ``edits + 1`` pieces of every item with this length."""
    cuts = [length * i // (edits + 1) for i in range(edits + 2)]
    return tuple(_divided([*zip(cuts, cuts[1:])]))


def fits_around(piece: Piece, item: str, text: str, start: int) -> bool:
    """Whether the text around an unchanged ``piece`` can be the item, which would start at ``start``."""
    def near(low: int, high: int, edits: int) -> tuple[int, int]:
        return max(0, start + low - edits), max(0, start + high + edits)

    if piece.halves and all(text.find(item[low:high], *near(low, high, piece.edits)) < 0 for low, high in piece.halves):
        return False
    for low, high, edits in piece.parts:
        part, (first, last) = item[low:high], near(low, high, edits)
        if text.find(part, first, last) < 0 and closest_end(part, text[first:last])[0] > edits:
            return False
    return True


class BenchmarkMatcher:
    """Finds a block of items (id, text) in texts."""

    def __init__(self, items: list[tuple[object, str]], error_rate: float = ERROR_RATE, min_chars: int = MIN_ITEM_CHARS):
        import ahocorasick

        by_text: dict[str, list] = defaultdict(list)
        for item_id, text in items:
            text = single_spaced(folded(text)).strip()
            if len(text) >= min_chars:
                by_text[text].append(item_id)
        self.items = [(text, int(len(text) * error_rate), ids) for text, ids in by_text.items()]
        pieces: dict[str, list[tuple[int, Piece]]] = defaultdict(list)
        for number, (text, edits, _) in enumerate(self.items):
            for piece in pieces_of(len(text), edits):
                pieces[text[piece.start:piece.end]].append((number, piece))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.pieces.add_word(piece, uses)
        self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[object, int, int, int]]:
        """(item id, start, end, edits) of every item in ``text``."""
        spaced = folded(text)
        text, places = single_spaced(spaced), None
        starts: dict[int, list[int]] = defaultdict(list)  # where an item with this hit would start
        for last, uses in self.pieces.iter(text):
            for number, piece in uses:
                start = last + 1 - piece.end
                if fits_around(piece, self.items[number][0], text, start):
                    starts[number].append(start)
        for number, guesses in starts.items():
            pattern, edits, ids = self.items[number]
            guesses.sort()
            low = guesses[0]
            for guess, following in zip(guesses, [*guesses[1:], None]):
                if following is not None and following - guess <= 2 * edits:
                    continue
                for begin, end, found in copies_in(pattern, edits, text, max(0, low - edits), guess + len(pattern) + edits):
                    places = places or places_in(spaced)
                    for item_id in ids:
                        yield item_id, places[begin], places[end - 1] + 1, found
                low = following


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[object, str]]]:
    """The items with text, read one partition after another into blocks of bounded size."""
    block, size = [], 0
    items = benchmark.select("item_id", "text").where(F.btrim("text", F.lit(" " + _SPACES)) != "").distinct()
    for item_id, text in items.toLocalIterator():
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    if block:
        yield block


def too_short_items(benchmark: DataFrame, min_chars: int = MIN_ITEM_CHARS) -> DataFrame:
    """The items that no document is searched for, as they are too short to mean anything."""
    text = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), f"[ {_SPACES}]+", " "))
    return benchmark.where(F.char_length(text) < min_chars)


def contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """``doc_id, item_id, start, end, edits``: where documents hold benchmark items.

    Case and the kind and length of white space don't count as edits. Positions
    are code points, the end exclusive. Items without text match nothing, and items with
    equal texts are all reported. Those under ``MIN_ITEM_CHARS`` characters are passed over
    (see :func:`too_short_items`). An empty result means that all are clean. The
    documents are read once for every block of items.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, item_id {item_type}, start long, end long, edits int"

    def matches(block: list[tuple[object, str]]) -> DataFrame:
        items = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            matcher = BenchmarkMatcher(items.value, error_rate)
            for batch in batches:
                yield pd.DataFrame([(doc_id, *hit) for doc_id, text in zip(batch["doc_id"], batch["text"])
                                    for hit in matcher.find(text)],
                                   columns=["doc_id", "item_id", "start", "end", "edits"])

        return id_and_text(docs).mapInPandas(run, schema)

    found = [matches(block) for block in benchmark_blocks(benchmark)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, columns unchanged."""
    def clean(block: list[tuple[object, str]]) -> Column:
        items = docs.sparkSession.sparkContext.broadcast(block)

        @F.pandas_udf("boolean")
        def without_items(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            matcher = BenchmarkMatcher(items.value, error_rate)
            for texts in batches:
                yield pd.Series([next(matcher.find(text), None) is None for text in texts], dtype=bool)

        return without_items(F.coalesce("text", F.lit("")))

    return reduce(DataFrame.where, map(clean, benchmark_blocks(benchmark)), docs)


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item, and how far it was edited."""
    return contaminated(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
