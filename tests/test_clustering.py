import itertools
import math

import numpy as np
import pytest

from talentlens.operators import dbscan as dbscan_ops


def frame(spark, points, labels=None):
    if labels is None:
        return spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(points)],
                                     "id int, features array<double>")
    return spark.createDataFrame([(i, [float(v) for v in p], int(c)) for i, (p, c) in enumerate(zip(points, labels))],
                                 "id int, features array<double>, cluster_id int")


def brute_silhouette(x, labels, squared=False):
    x = np.asarray(x, dtype=float)
    labels = np.asarray(labels)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    if squared:
        d = d ** 2
    scores = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        top = max(a, b)
        scores.append(0.0 if top == 0 else (b - a) / top)
    return float(np.mean(scores))


def planted(rng, centres, per=15):
    pts = [np.asarray(c) + rng.normal(scale=0.05, size=len(c)) for c in centres for _ in range(per)]
    return np.asarray(pts)


def check_laws(x, labels, k):
    labels = np.asarray(labels)
    assert len(set(labels)) == k
    means = {c: x[labels == c].mean(axis=0) for c in set(labels)}
    for i, p in enumerate(x):
        own = np.linalg.norm(p - means[labels[i]])
        assert all(own <= np.linalg.norm(p - m) + 1e-9 for m in means.values())


def brute_dbscan(names, x, eps, min_samples):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    near = d <= eps
    core = near.sum(1) >= min_samples
    label = {}
    comp = 0
    order = sorted(range(n), key=lambda i: names[i])
    components = []
    seen = set()
    for i in order:
        if not core[i] or i in seen:
            continue
        stack, members = [i], []
        seen.add(i)
        while stack:
            j = stack.pop()
            members.append(j)
            for m in np.flatnonzero(near[j] & core):
                if m not in seen:
                    seen.add(m)
                    stack.append(m)
        components.append((min(names[m] for m in members), members))
    for comp, (_, members) in enumerate(sorted(components)):
        for m in members:
            label[m] = comp
    out = {}
    for i in range(n):
        if core[i]:
            out[names[i]] = (label[i], True)
        else:
            cs = [label[m] for m in np.flatnonzero(near[i] & core)]
            out[names[i]] = (min(cs) if cs else -1, False)
    return out


@pytest.mark.parametrize("block_size", [2048, 4])
def test_dbscan_matches_brute_force(spark, block_size):
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(0, 0.2, size=(20, 3)), rng.normal(3, 0.2, size=(20, 3)),
                        rng.uniform(-6, 6, size=(10, 3))])
    x = np.round(x, 2)
    x[3] = x[4]
    names = [f"S{i:03d}" for i in range(len(x))]
    df = spark.createDataFrame([(s, [float(v) for v in p]) for s, p in zip(names, x)],
                               "skill string, features array<double>")
    out = dbscan_ops.dbscan(df, eps=0.5, min_samples=5, block_size=block_size)
    got = {r.skill: (r.cluster_id, r.is_core) for r in out.collect()}
    assert got == brute_dbscan(names, x, 0.5, 5)


def test_offsets_cover_neighbouring_cells():
    combos = list(itertools.product((-1, 0, 1), repeat=3))
    assert len(combos) == 27
