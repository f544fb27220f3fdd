import math

import numpy as np

from talentlens.operators.features import standardize_features, tfidf_skill_names, tfidf_vocabulary


def test_standardize_population_deviation(spark):
    profile = spark.createDataFrame(
        [("A", 1, 1.0, 5.0), ("B", 2, 1.0, None), ("C", 3, 1.0, 7.0)],
        "skill string, employee_count bigint, avg_proficiency double, avg_experience double")
    out = {r.skill: r.features for r in standardize_features(profile).collect()}
    z = math.sqrt(1.5)
    assert np.allclose([out[s][0] for s in "ABC"], [-z, 0.0, z])
    assert [out[s][1] for s in "ABC"] == [0.0, 0.0, 0.0]
    # A NULL value gives 0; the rest are scaled over non-NULL values.
    assert out["B"][2] == 0.0
    assert np.allclose([out["A"][2], out["C"][2]], [-1.0, 1.0])


def test_tfidf_tokens_and_weights(spark):
    skills = ["NODE.JS", "CI/CD", "R", "C++", "PYTHON", "PYTHON SCRIPTING", "JS TOOLS"]
    df = spark.createDataFrame([(s,) for s in skills], "skill string")
    rows = tfidf_skill_names(df).collect()
    by_skill = {}
    for r in rows:
        by_skill.setdefault(r.skill, {})[r.term] = r.tfidf
    assert set(by_skill["NODE.JS"]) == {"node", "js"}
    assert set(by_skill["CI/CD"]) == {"ci", "cd"}
    assert "R" not in by_skill and "C++" not in by_skill
    # Brute force: tf * (ln((1 + n) / (1 + df)) + 1), then L2 per document.
    n = len(skills)
    docs = {"NODE.JS": ["node", "js"], "CI/CD": ["ci", "cd"], "PYTHON": ["python"],
            "PYTHON SCRIPTING": ["python", "scripting"], "JS TOOLS": ["js", "tools"]}
    dfreq = {}
    for terms in docs.values():
        for t in set(terms):
            dfreq[t] = dfreq.get(t, 0) + 1
    for skill, terms in docs.items():
        w = {t: terms.count(t) * (math.log((1 + n) / (1 + dfreq[t])) + 1) for t in set(terms)}
        norm = math.sqrt(sum(v * v for v in w.values()))
        for t, v in w.items():
            assert math.isclose(by_skill[skill][t], v / norm, rel_tol=1e-12)


def test_vocabulary_cap_breaks_ties_by_term(spark):
    df = spark.createDataFrame([("AA BB",), ("BB CC",), ("DD",)], "skill string")
    vocab = [r.term for r in tfidf_vocabulary(df, size=2).orderBy("index").collect()]
    assert vocab == ["aa", "bb"]
