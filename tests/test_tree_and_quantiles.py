"""The tree of skills and the summaries of uploads against sorting everything."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentlens.functions.claims import years_as_int
from talentlens.operators import quantiles, skill_tree
from talentlens.plans import audit_reports, clustering
from talentlens.plans.etl import raw_claims


def plain_tree(points):
    """Take all links from the shortest on and keep those that join two groups; also the groups up to each distance."""
    names = sorted(points, key=str.encode)
    data = np.array([points[n] for n in names])
    links = []
    for i in range(len(names)):
        away = np.round(np.sqrt(((data[i + 1:] - data[i]) ** 2).sum(axis=1)), 9)
        links += [(float(d), i, i + 1 + j) for j, d in enumerate(away)]
    group = list(range(len(names)))

    def root(i):
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    tree = []
    for d, i, j in sorted(links):
        if root(i) != root(j):
            group[root(i)] = root(j)
            tree.append((names[i], names[j], d))
    return tree


def groups(links, names):
    group = {n: {n} for n in names}
    for a, b in links:
        if group[a] is not group[b]:
            joined = group[a] | group[b]
            group.update(dict.fromkeys(joined, joined))
    return {frozenset(g) for g in group.values()}


@pytest.mark.parametrize("block_points", [2048, 300])
def test_tree_of_uploaded_skills(spark, mid_dir, block_points):
    features = clustering.standardize_features(spark, mid_dir)
    points = {r.skill: r.features for r in features.collect()}
    wanted = plain_tree(points)
    tree = skill_tree.cluster_tree(features, block_points)
    assert sorted(tuple(r) for r in tree.collect()) == sorted(wanted)


def test_points_at_one_place_are_compared_once(spark, monkeypatch):
    """Also where different places are so near that their distance rounds to 0."""
    compared, links = [], skill_tree._candidate_links
    monkeypatch.setattr(skill_tree, "_candidate_links", lambda points, size: compared.append(points.count()) or links(points, size))
    points = {f"s{i}": [float(i % 3), 0.0] for i in range(60)}
    for near, wanted in ((points, [3]), (points | {f"r{i}": [1 + 1e-11 * i, 0.0] for i in range(1, 4)} | {"t": [1 + 1e-11, 0.0]}, [6, 26])):
        compared.clear()
        tree = skill_tree.cluster_tree(spark.createDataFrame([*near.items()], "skill string, features array<double>"), 25)
        assert sorted(tuple(r) for r in tree.collect()) == sorted(plain_tree(near))
        assert compared == wanted


def test_cuts_follow_all_links(spark):
    """With many equal points and distances."""
    random = Random(2)
    points = {f"s{i}": [float(random.randint(0, 6)), float(random.randint(0, 6))] for i in range(120)}
    df = spark.createDataFrame([*points.items()], "skill string, features array<double>")
    tree = skill_tree.cluster_tree(df, 25)
    assert sorted(tuple(r) for r in tree.collect()) == sorted(plain_tree(points))
    for distance in (0.0, 1.0):
        clusters = defaultdict(set)
        for r in skill_tree.cut_tree(tree, df, distance).collect():
            clusters[r.cluster].add(r.skill)
        near = [(a, b) for a in points for b in points if np.hypot(*np.subtract(points[a], points[b])) <= distance]
        assert {frozenset(c) for c in clusters.values()} == groups(near, points)


def test_trees_of_few_points(spark):
    for n in (0, 1, 2):
        df = spark.createDataFrame([(f"s{i}", [1.0]) for i in range(n)], "skill string, features array<double>")
        tree = skill_tree.cluster_tree(df)
        assert [tuple(r) for r in tree.collect()] == [("s0", "s1", 0.0)] * (n == 2)
        assert skill_tree.cut_tree(tree, df, 1.0).count() == n


def check_quantiles(rows, values):
    for r in rows:
        own = np.array(values)
        assert r.value_count == len(own) and r.years in values
        assert (own < r.years).mean() <= r.quantile + 0.01 and (own <= r.years).mean() >= r.quantile - 0.01


def test_quantiles_of_any_uploads(spark, mid_dir, tmp_path):
    raw = raw_claims(spark, mid_dir)
    values = defaultdict(list)
    for r in raw.select("source_file", years_as_int("years_experience").alias("years")).where("years IS NOT NULL").collect():
        values[r.source_file].append(r.years)
    stored = audit_reports.store_upload_summaries(raw, str(tmp_path / "summaries"))
    assert stored.count() == raw.select("source_file").distinct().count()
    dates = {r.source_file: r.snapshot_date for r in stored.collect()}

    by_date = defaultdict(list)
    for r in audit_reports.upload_quantiles(spark, mid_dir).collect():
        by_date[r.snapshot_date].append(r)
    assert set(by_date) == {dates[file] for file in values} and None in by_date
    for date, rows in by_date.items():
        assert [r["quantile"] for r in sorted(rows)] == [0.05, 0.25, 0.5, 0.75, 0.95]
        check_quantiles(rows, [y for file, own in values.items() if dates[file] == date for y in own])

    late = F.col("source_file").startswith("raw/late/").alias("late")
    for r in quantiles.quantiles_of(stored, late, (0.1, 0.9)).collect():
        check_quantiles([r], [y for file, own in values.items() if file.startswith("raw/late/") == r.late for y in own])


def test_uploads_without_years_have_no_quantiles(spark):
    raw = spark.createDataFrame([("a", None), ("b", "n/a"), ("c", "4")], "source_file string, years_experience string")
    summaries = quantiles.upload_summaries(raw)
    assert summaries.count() == 3
    found = quantiles.quantiles_of(summaries, F.col("source_file")).collect()
    assert {(r.source_file, r.value_count, r.years) for r in found} == {("c", 1, 4)} and len(found) == 5
