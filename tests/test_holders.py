"""Skills with the same holders against a comparison of all pairs."""

from collections import defaultdict
from random import Random

from talentlens.operators.holders import similar_skills
from talentlens.plans import etl


def all_pairs(claims):
    people = defaultdict(set)
    for employee, skill in claims:
        people[skill].add(employee)
    names = sorted(people, key=str.encode)
    out = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            both = len(people[a] & people[b])
            if both and both / len(people[a] | people[b]) >= 0.5:
                out[a, b] = both, both / len(people[a] | people[b])
    return out


def found_pairs(df):
    rows = df.collect()
    found = {(r.skill_a, r.skill_b): (r.shared, r.similarity) for r in rows}
    assert len(found) == len(rows)
    return found


def check(found, wanted):
    assert all(wanted.get(pair) == counts for pair, counts in found.items())
    assert len(found) >= 0.97 * len(wanted) > 0


def test_uploaded_claims(spark, mid_dir):
    claims = etl.scored_claims(spark, mid_dir)
    check(found_pairs(similar_skills(claims)), all_pairs([(r.employee_id, r.skill) for r in claims.collect()]))


def test_pairs_close_to_the_limit(spark):
    random = Random(8)
    claims = set()
    for i in range(150):
        people = random.sample(range(100_000), 60)
        claims |= {(f"e{p}", f"s{i}") for p in people[:40]} | {(f"e{p}", f"t{i}") for p in people[13 + i % 3:54]}
    df = spark.createDataFrame(sorted(claims), "employee_id string, skill string")
    check(found_pairs(similar_skills(df)), all_pairs(claims))


def test_no_claims(spark):
    assert similar_skills(spark.createDataFrame([], "employee_id string, skill string")).count() == 0
