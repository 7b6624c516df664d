"""Approximate summaries, device clusters and content-type imputation,
checked against exact or brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from feedsmith import jobs
from feedsmith.operators import graph, imputation


def _exact(spark, sf, column):
    latest = jobs.keep_latest(spark, sf)
    return {r[0]: r[1] for r in latest.groupBy(column).agg(F.count_distinct("user_id")).collect()}


def _check_estimates(estimates, exact):
    assert set(estimates) == set(exact)
    for group, n in exact.items():
        est = estimates[group]
        if n <= 100:
            assert est == n, (group, est, n)
        else:
            assert abs(est - n) <= 0.05 * n, (group, est, n)


def test_approx_users_by_province(spark, sf):
    est = {r[0]: r[1] for r in jobs.approx_users_by_province(spark, sf).collect()}
    _check_estimates(est, _exact(spark, sf, "province"))


def test_approx_users_by_content_type(spark, sf):
    est = {r[0]: r[1] for r in jobs.approx_users_by_content_type(spark, sf).collect()}
    _check_estimates(est, _exact(spark, sf, "content_type"))


def test_play_time_quantiles_within_one_percent_of_rank(spark, sf):
    latest = jobs.keep_latest(spark, sf)
    groups = defaultdict(list)
    for r in latest.select("content_type", "play_time_ms").collect():
        groups[r[0]].append(r[1])
    out = jobs.approx_play_time_quantiles(spark, sf).collect()
    assert {r["content_type"] for r in out} == set(groups)
    for r in out:
        values = sorted(groups[r["content_type"]])
        n = len(values)
        assert r["rows"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "the percentile is a value of the group"
            assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 0), (q, v, target)


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, d in edges:
        a, b = find(("u", u)), find(("d", d))
        if a != b:
            parent[a] = b
    members = defaultdict(set)
    for u, _ in edges:
        members[find(("u", u))].add(u)
    return {u: (min(m), len(m)) for m in members.values() for u in m}


def test_shared_device_clusters_match_union_find(spark, sf):
    clean = jobs.reporting_clean(spark, sf)
    edges = [(r[0], r[1]) for r in clean.where((F.col("user_id") != 0) & (F.col("session_id") != "unknown"))
             .select("user_id", "session_id").distinct().collect()]
    expected = _components(edges)
    got = {r[0]: (r[1], r[2]) for r in jobs.shared_device_clusters(spark, sf).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_connected_users_on_a_chain(spark):
    # Made-up chain 5 - a - 3 - b - 9 and a separate pair 7 - c.
    edges = spark.createDataFrame([(5, "a"), (3, "a"), (3, "b"), (9, "b"), (7, "c")], "user_id int, session_id string")
    got = {r[0]: (r[1], r[2]) for r in graph.connected_users(edges).collect()}
    assert got == {5: (3, 3), 3: (3, 3), 9: (3, 3), 7: (7, 1)}


def test_imputation_held_out_accuracy(spark, sf):
    typed = jobs.feed_typed_read(spark, sf).where(F.col("content_type").isNotNull())
    typed = typed.withColumn("_fold", F.abs(F.xxhash64("source_file", "user_id", "event_type", "start_watching")) % 5)
    train, test = typed.where("_fold != 0"), typed.where("_fold = 0")
    model = imputation.train(train)
    scored = imputation.predict(model, test).withColumn("_truth", imputation.canonical_type("content_type"))
    stats = scored.agg(F.avg((F.col("predicted_content_type") == F.col("_truth")).cast("double")).alias("acc"),
                       F.count(F.lit(1)).alias("n")).first()
    assert stats["n"] > 1000
    assert stats["acc"] > 0.9


def test_imputation_fills_every_missing_type(spark, sf):
    out = jobs.content_type_imputation(spark, sf)
    missing = jobs.feed_typed_read(spark, sf).where(F.col("content_type").isNull()).count()
    assert out.count() == missing
    assert out.where(F.col("predicted_content_type").isNull()).count() == 0
    assert {r[0] for r in out.select("predicted_content_type").distinct().collect()} <= {"Series", "Movie", "Clip", "Live"}


def test_connected_users_on_a_long_chain(spark):
    # Made-up chain of 60 viewers, neighbours sharing one device, ids shuffled.
    import random
    ids = list(range(100, 160))
    random.Random(7).shuffle(ids)
    edges = [(ids[i], f"d{i}") for i in range(60)] + [(ids[i + 1], f"d{i}") for i in range(59)]
    df = spark.createDataFrame(edges, "user_id int, session_id string")
    got = {r[0]: (r[1], r[2]) for r in graph.connected_users(df).collect()}
    assert got == {u: (100, 60) for u in ids}
