"""Personal data in documents: patterns propose, checks confirm, context scores.

Each kind has a pattern and, where numbers carry one, a checksum: Luhn for cards,
mod 97 for bank accounts (IBAN). The score starts from how sure pattern and check
are. It rises when a word near the span names the kind, such as "phone" before a
number. Everything is built from SQL functions.

The patterns are possessive and start only where a run of their characters does,
so a long run is read once. ``\\G`` lets a span start where the last one ended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm.corpus import id_and_text, read_documents
from talentlens.llm.spans import count_of, joined

# Characters before and after a span in which a word may name its kind.
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.5  # of what is missing to certainty


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _is_address(found: Column) -> Column:
    def fits(part: Column) -> Column:
        value = F.ltrim(part, F.lit("0"))
        return (F.char_length(value) < 3) | ((F.char_length(value) == 3) & (value <= "255"))

    return F.forall(F.split(found, "\\."), fits)


def _is_card(found: Column) -> Column:
    return F.char_length(_digits(found)).between(12, 19) & F.call_function("luhn_check", _digits(found))


def _is_phone(found: Column) -> Column:
    return F.char_length(_digits(found)).between(9, 15)


def _is_account(found: Column) -> Column:
    plain = F.replace(found, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def add(rest: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")  # A is 10, Z is 35
        return (rest * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


# The countries whose account numbers have this many characters.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers of exactly their country's length, in groups of four or without spaces."""
    def of_length(length: int, countries: str) -> str:
        groups, rest = divmod(length - 4, 4)
        end = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{end}"

    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(of_length(*row) for row in ACCOUNT_LENGTHS.items())})\b"


@dataclass(frozen=True)
class Kind:
    name: str
    hint: str  # a text without a match for it has no span of this kind
    pattern: str
    confirm: object  # None, or a check of the text found
    sure: float
    context: str


_NAME = "[A-Za-z0-9._%+-]"

KINDS = [
    Kind("email", "@", rf"(?:(?<!{_NAME})|\G){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None, 0.9,
         "mail|contact|write|@"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_address, 0.5,
         r"\bip\b|address|host|server|login"),
    Kind("card", "[0-9]{2}|[0-9][ -][0-9]", r"[0-9](?:[\x20-]?[0-9]){11,}+", _is_card, 0.8,
         "card|visa|credit|payment|paid"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, 0.6, "phone|tel|call|mobile|fax"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", _account_pattern(), _is_account, 0.9, "iban|account|bank|transfer"),
]
BASE_KINDS = ["email", "ip", "card", "phone"]


def _located(text: Column, found: Column, kind: Kind, rank: int) -> Column:
    """The spans of the strings ``found``: what lies between them gives their places."""
    between = F.split(text, kind.pattern, -1)
    parts = F.arrays_zip(between.alias("before"), found.alias("found"),
                         F.slice(between, F.lit(2), F.size(found)).alias("after"))
    span = "struct<start:int,rank:int,kind:string,end:int,score:double>"

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["before"])
        end = start + F.char_length(part["found"])
        near = F.lower(F.concat(F.right(part["before"], F.lit(CONTEXT_CHARS)), F.lit(" "),
                                F.left(part["after"], F.lit(CONTEXT_CHARS))))
        score = kind.sure + F.when(near.rlike(kind.context), (1 - kind.sure) * CONTEXT_WEIGHT).otherwise(0.0)
        own = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
                               end.alias("end"), score.alias("score")).cast(span))
        good = kind.confirm(part["found"]) if kind.confirm else F.lit(True)
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], own))
                        .otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
    return F.aggregate(F.filter(parts, lambda p: p["found"].isNotNull()), nothing, step, lambda s: s["spans"])


def find_pii(docs: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """``doc_id, text, spans`` with the spans of every kind by their start.

    A span is (start, rank, kind, end, score), in code points, the end exclusive;
    ``rank`` orders kinds that start together. Null and empty texts have none.
    """
    chosen = [(rank, kind) for rank, kind in enumerate(KINDS) if kinds is None or kind.name in kinds]
    found = id_and_text(docs).select("doc_id", "text", *(
        F.when(F.col("text").rlike(kind.hint), F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0)))
        .alias(kind.name) for _, kind in chosen))
    spans = [F.when(F.size(kind.name) > 0, _located(F.col("text"), F.col(kind.name), kind, rank))
             for rank, kind in chosen]
    return found.select("doc_id", "text", F.sort_array(F.flatten(F.array_compact(F.array(*spans)))).alias("spans"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document, with a score for each place."""
    found = find_pii(read_documents(spark, tables_dir)).select(
        "doc_id", "spans", F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS)).alias("base"))
    return found.select("doc_id", *(count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in BASE_KINDS),
                        F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
                        F.transform("spans", lambda s: s["score"]).alias("scores"))
