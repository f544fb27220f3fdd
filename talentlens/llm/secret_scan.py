"""Secrets in documents: known forms, and strings that pass as random.

Three patterns find assignments of passwords and tokens, cloud access keys and
long hexadecimal strings. Other long strings go through a battery of tests for
the encoding that their characters suggest:

- Chi-squared: are the symbols as evenly used as a random string's?
- Runs and serial correlation: does the order look random? Sequences such as an
  alphabet use their symbols evenly but fail here.

For those that pass, the p-value is the chance that ordinary text looks as random.
It comes from how much likelier the string is as random symbols of its encoding
than as text, which rarely keeps to a few letters, mixes digits or capitals into
words or uses rare letters often. It shrinks with length, as longer strings show more.

How many strings are tested grows with the corpus, and chance finds with it. A
false-discovery limit, set for each range of lengths from the p-values of all
documents, keeps the expected share of chance finds below ``MAX_FALSE_SHARE``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm.corpus import id_and_text, read_documents
from talentlens.llm.spans import count_of, joined
from talentlens.session import checkpointed

BASE_KINDS = ["assign", "access", "hex"]
MAX_FALSE_SHARE = 0.001

_ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         re.IGNORECASE | re.ASCII)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LONG_STRING = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")

_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Encodings from the narrowest to the widest.
ENCODINGS = [_DIGITS + "abcdef", _DIGITS + "ABCDEF", _UPPER + "234567", _DIGITS + _LOWER, _DIGITS + _UPPER,
             _DIGITS + _UPPER + _LOWER, _UPPER + _LOWER + _DIGITS + "+/", _UPPER + _LOWER + _DIGITS + "-_"]

# How often each letter stands among a hundred of text, about the mean of English, German, French and Spanish.
_LETTERS = dict(zip(_LOWER, (8, 2, 3, 4, 14, 2, 2, 3, 7, 1, 1, 4, 3, 7, 6, 2, 1, 7, 7, 7, 4, 1, 1, 1, 1, 1)))

# How often a small letter, a capital, a digit or a sign follows each of them in words, names, paths and numbers.
_FOLLOWS = {"a": {"a": 0.80, "A": 0.08, "0": 0.02, "-": 0.10}, "A": {"a": 0.30, "A": 0.60, "0": 0.03, "-": 0.07},
            "0": {"a": 0.05, "A": 0.05, "0": 0.75, "-": 0.15}, "-": {"a": 0.55, "A": 0.20, "0": 0.20, "-": 0.05}}

# A random string fails the chi-squared test this often.
UNEVEN_FAILURES = 0.0001

# A random string fails one of the two order tests this often.
ORDER_FAILURES = 0.01

# p-values are counted in steps of a quarter of a power of ten, down to 10^-50.
_STEPS, _LAST_STEP = 4, 200


def _upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def _kind(symbol: str) -> str:
    return "a" if symbol in _LOWER else "A" if symbol in _UPPER else "0" if symbol in _DIGITS else "-"


def text_log_chance(string: str) -> float:
    """The logarithm of the chance that ordinary text of this length reads ``string``."""
    kinds = [_kind(c) for c in string]
    share = {"0": 0.1, "-": 0.5}
    return (sum(math.log(share.get(kind) or _LETTERS[c.lower()] / 100) for kind, c in zip(kinds, string))
            + sum(math.log(_FOLLOWS[one][following]) for one, following in zip(kinds, kinds[1:])))


def random_p_value(string: str) -> float | None:
    """The chance that ordinary text looks as random as ``string``, at most.

    None if the string fits no encoding, holds digits only, is uneven or has an order.
    """
    symbols = next((e for e in ENCODINGS if set(string) <= set(e)), None)
    if symbols is None or string.isdigit():
        return None
    n, k = len(string), len(symbols)
    values = np.array([symbols.index(c) for c in string])

    high = values >= k / 2
    above, below = int(high.sum()), int(n - high.sum())
    if not above or not below:
        return None
    runs = 1 + int((high[1:] != high[:-1]).sum())
    expected = 1 + 2 * above * below / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    centred = values - values.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / (centred ** 2).sum()) * math.sqrt(n)
    if min(2 * _upper_tail(abs(runs - expected) / spread), 2 * _upper_tail(abs(serial))) < ORDER_FAILURES / 2:
        return None

    chi_squared = k / n * float((np.bincount(values, minlength=k) ** 2).sum()) - n
    spread = 2 / (9 * (k - 1))  # of the statistic's cube root, which is close to normal
    if _upper_tail(((chi_squared / (k - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(spread)) < UNEVEN_FAILURES:
        return None
    # By Markov's inequality, text is x times likelier as random symbols in at most one of x cases. Any encoding may fit.
    return math.exp(min(0.0, text_log_chance(string) + n * math.log(k) + math.log(len(ENCODINGS))))


def length_band(length: int) -> int:
    """Strings of like length are judged together; each band doubles the last."""
    return int(math.log2(length / 20))


def spans_in(text: str) -> list[tuple[int, int, str, int, int | None, int | None]]:
    """(start, rank, kind, end, band, step) of known forms and tested strings."""
    spans = [(m.start(), 0, "assign", m.end(), None, None) for m in _ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, "access", m.end(), None, None) for m in _ACCESS_KEY.finditer(text)]
    spans += [(m.start(), 2, "hex", m.end(), None, None) for m in _HEX.finditer(text)]
    known = sorted((s[0], s[3]) for s in spans)
    at = 0
    for m in _LONG_STRING.finditer(text):
        while at < len(known) and known[at][1] <= m.start():
            at += 1
        if at < len(known) and known[at][0] < m.end():
            continue
        if (p := random_p_value(m[0])) is not None:
            step = min(_LAST_STEP, int(-math.log10(max(p, 1e-300)) * _STEPS))
            spans.append((m.start(), 3, "random", m.end(), length_band(len(m[0])), step))
    return sorted(spans, key=lambda s: s[:2])


def discovery_limits(tested: DataFrame, max_false_share: float = MAX_FALSE_SHARE) -> dict[int, int]:
    """For each length band the step from which strings are reported.

    Benjamini and Hochberg's rule on the counts of ``band, step``. There are at
    most a few thousand counts, however many strings were tested.
    """
    limits = {}
    counts = tested.groupBy("band", "step").count().toPandas().sort_values("step", ascending=False)
    for band, rows in counts.groupby("band", sort=False):
        chance = 10.0 ** (-rows["step"] / _STEPS) * rows["count"].sum()
        passed = rows["step"][chance <= max_false_share * rows["count"].cumsum()]
        if len(passed):
            limits[int(band)] = int(passed.min())
    return limits


def find_secrets(docs: DataFrame, max_false_share: float = MAX_FALSE_SHARE) -> DataFrame:
    """``doc_id, spans`` with (start, rank, kind, end, band, step) by their start.

    Positions are code points, the end exclusive. Known forms are always
    reported, and a string that overlaps one isn't tested. Null and empty texts
    have no spans.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["start", "rank", "kind", "end", "band", "step"]
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": [
                [dict(zip(names, span)) for span in spans_in(text)] for text in batch["text"]]})

    found = checkpointed(id_and_text(docs).mapInPandas(
        run, f"doc_id {kind}, spans array<struct<start:int,rank:int,kind:string,end:int,band:int,step:int>>"))
    tested = found.select(F.inline("spans")).where("kind = 'random'")
    limits = discovery_limits(tested, max_false_share)

    def reported(span):
        passed = [(span["band"] == band) & (span["step"] >= step) for band, step in limits.items()]
        known = span["kind"] != "random"
        for one in passed:
            known = known | one
        return known

    return found.select("doc_id", F.filter("spans", reported).alias("spans"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_documents(spark, tables_dir)).select(
        "doc_id", "spans", F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS)).alias("base"))
    return found.select("doc_id", *(count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in BASE_KINDS),
                        F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
