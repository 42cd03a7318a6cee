import hashlib

import numpy as np
import pytest

from grouse.llm import clusters


def plain_clusters(rows, k, rounds, scale, dimensions, seed):
    """Every vector against every centroid, in Python's whole numbers."""
    kept = []
    for vec_id, vector in rows:
        if vector is not None and len(vector) == dimensions and all(x is not None and np.isfinite(x) for x in vector):
            kept.append((vec_id, [int(np.floor(scale * float(np.float32(x)))) for x in vector]))
    def hashed(row):
        return (row[0] is None, hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest() if row[0] is not None else "", row[1])

    centroids = [v for _, v in sorted(kept, key=hashed)[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        where = [nearest(v)[1] for _, v in kept]
        for c in set(where):
            members = [v for (_, v), w in zip(kept, where) if w == c]
            centroids[c] = [sum(x) // len(members) for x in zip(*members)]
    return [(i, nearest(v)[1], nearest(v)[0]) for i, v in kept], centroids


def made_up_vectors(n, dimensions, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, dimensions))
    return [(i, (centres[i % 5] + 0.3 * rng.normal(size=dimensions)).astype(np.float32).tolist()) for i in range(n)]


def test_result_is_that_of_comparing_all_pairs(spark):
    rows = made_up_vectors(400, 6)
    # Equal vectors under other ids, a repeated row, and rows that hold no vector.
    rows += [(1000 + i, v) for i, v in rows[:40]] + rows[:3] + [(None, rows[9][1])]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0] * 5 + [None]), (2004, [1.0] * 5 + [float("nan")]), (2005, [float("inf")] + [1.0] * 5)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<float>, distance int")
    placed, centroids = clusters.cluster(frame.repartition(7), clusters=4, rounds=3, dimensions=6)
    want, want_centroids = plain_clusters(rows, 4, 3, 1024, 6, 3)
    assert centroids == want_centroids
    assert sorted(map(str, placed.collect())) == sorted(f"Row(vec_id={i}, cluster={c}, distance={d})" for i, c, d in want)


def test_no_and_few_vectors(spark):
    frame = spark.createDataFrame([(1, [0.0, 0.0]), (2, [0.0, 0.0]), (3, [1.0, 0.5])], "vec_id bigint, embedding array<double>")
    placed, centroids = clusters.cluster(frame, dimensions=2)
    assert len(centroids) == 3
    assert sorted(r.distance for r in placed.collect()) == [0, 0, 0]
    assert clusters.cluster(frame.limit(0), dimensions=2)[0].count() == 0


def test_bounds_hold_and_spare_comparisons():
    vectors = np.array([np.floor(1024 * np.array(v)) for _, v in made_up_vectors(2000, 64)]).astype(np.int32)
    pivots, centroids = vectors[:8].astype(np.int64), vectors[100:108].astype(np.int64)
    finder = clusters.NearestCentroid(centroids, pivots)
    distances = clusters.pivot_distances(vectors, pivots)
    exact = np.sqrt(((vectors[:, None].astype(float) - centroids) ** 2).sum(axis=2))
    assert (finder.lower_bounds(distances.astype(float)) <= exact).all()
    nearest, _, compared = finder.assign(vectors, distances)
    assert (nearest == exact.argmin(axis=1)).all()
    assert compared < 0.8 * exact.size


def test_too_large_components_are_refused():
    import pyarrow as pa

    with pytest.raises(ValueError, match="64 bits"):
        clusters.whole_vectors(pa.array([[1e30, 0.0]]), 2, 1024)
