"""Feature preparation for clustering: z-scored profiles and TF-IDF of skill names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlens.operators.common import attach_scalars, shared
from talentlens.schemas import PROFILE_FEATURES

# A term is a maximal run of two or more word characters: letters or digits of
# any script, or underscore.
TERM_PATTERN = r"[\p{L}\p{Nd}_]{2,}"

DEFAULT_VOCABULARY_SIZE = 50


def scaler_statistics(profile: DataFrame, features=PROFILE_FEATURES) -> DataFrame:
    """One row: the mean and population deviation of each feature over non-NULL values."""
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_pop(c).alias(f"sd_{c}")]
    return profile.agg(*aggs)


def apply_scaler(df: DataFrame, stats: DataFrame, features=PROFILE_FEATURES,
                 out_col: str = "features") -> DataFrame:
    """Add ``features``, the z-scores of the named columns under the given statistics.

    A NULL value, or a feature whose deviation is 0 or NULL, gives 0.
    """
    joined = attach_scalars(df, stats)
    zs = []
    for c in features:
        mean, sd = F.col(f"mean_{c}"), F.col(f"sd_{c}")
        ok = F.col(c).isNotNull() & sd.isNotNull() & (sd != 0)
        zs.append(F.when(ok, (F.col(c) - mean) / sd).otherwise(F.lit(0.0)))
    drop = [f"{p}_{c}" for c in features for p in ("mean", "sd")]
    return joined.withColumn(out_col, F.array(*zs)).drop(*drop)


def standardize_features(profile: DataFrame, features=PROFILE_FEATURES,
                         key: str = "skill") -> DataFrame:
    """One row per skill with ``features`` = z-scores of headcount, proficiency, experience.

    The profile (one row per skill) is materialised once, since both the
    statistics and the scaling read it.
    """
    profile = shared(profile.select(key, *features))
    return apply_scaler(profile, scaler_statistics(profile, features), features).select(key, "features")


def skill_terms(skills: DataFrame, key: str = "skill") -> DataFrame:
    """Term counts per document: ``(skill, term, tf)`` from the lower-cased name."""
    tokens = skills.select(key, F.explode(F.regexp_extract_all(F.lower(F.col(key)), F.lit(TERM_PATTERN), 0))
                           .alias("term"))
    return tokens.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def tfidf_vocabulary(skills: DataFrame, size: int = DEFAULT_VOCABULARY_SIZE,
                     key: str = "skill") -> DataFrame:
    """The ``size`` most frequent terms with their smoothed IDF weights.

    Rows ``(index, term, df, idf)``: ``index`` is the position in the
    vocabulary (terms in binary order), ``idf = ln((1 + n) / (1 + df)) + 1``
    over the ``n`` documents. The top-``size`` cut is a distributed top-k
    (ties to the smaller term), so at most ``size`` rows exist.
    """
    docs = shared(skills.select(key).distinct())
    terms = skill_terms(docs, key)
    totals = terms.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    top = totals.orderBy(F.desc("total"), F.asc("term")).limit(size)
    n_docs = docs.agg(F.count(F.lit(1)).alias("_n"))
    vocab = attach_scalars(top, n_docs).withColumn(
        "idf", F.log((F.lit(1.0) + F.col("_n")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))
    return vocab.select(
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("index"),
        "term", F.col("df").cast("long"), "idf")


def tfidf_weights(skills: DataFrame, vocabulary: DataFrame, key: str = "skill") -> DataFrame:
    """L2-normalised TF-IDF weights ``(skill, term, tfidf)`` under a fitted vocabulary.

    Only vocabulary terms count; a skill without any has no rows. The
    vocabulary is at most a few dozen rows and is broadcast.
    """
    terms = skill_terms(skills.select(key).distinct(), key)
    raw = terms.join(F.broadcast(vocabulary.select("index", "term", "idf")), "term").withColumn(
        "_w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(key)))
    return raw.select(key, "term", "index", (F.col("_w") / norm).alias("tfidf")).where(F.col("tfidf") != 0)


def tfidf_skill_names(skills: DataFrame, size: int = DEFAULT_VOCABULARY_SIZE,
                      key: str = "skill") -> DataFrame:
    """TF-IDF of skill names over the ``size`` most frequent terms, one document per skill."""
    skills = shared(skills.select(key).distinct())
    vocab = tfidf_vocabulary(skills, size, key)
    return tfidf_weights(skills, vocab, key).select(key, "term", "tfidf")


def tfidf_vectors(skills: DataFrame, vocabulary: DataFrame, size: int,
                  key: str = "skill") -> DataFrame:
    """Dense TF-IDF vectors ``(skill, tfidf_vector)`` in vocabulary order, zeros elsewhere.

    Every skill gets a vector, all zeros when it has no vocabulary term.
    """
    weights = tfidf_weights(skills, vocabulary, key)
    sparse = weights.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("index", "tfidf"))).alias("_m"))
    docs = skills.select(key).distinct().join(sparse, key, "left")
    dense = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                        lambda i: F.coalesce(F.try_element_at(F.col("_m"), i), F.lit(0.0)))
    return docs.select(key, dense.alias("tfidf_vector"))
