"""Approximate jobs stay within their stated error against exact answers."""

import itertools

from pyspark.sql import functions as F

from loglens.plans import flow, friends
from loglens.plans.ratings import seen_tiers


def _exact_lines(spark, data_dir):
    df = flow.valid_flows(flow.flow_lines(spark, data_dir)).where(F.col("event_time").isNotNull())
    return df.select("phone", "t_ms", (F.col("up_flow") + F.col("down_flow")).alias("bytes"),
                     F.to_date(F.timestamp_millis("t_ms")).alias("day")).toPandas()


def test_distinct_phones_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.1"
    exact = _exact_lines(spark, d).groupby("day")["phone"].nunique()
    got = {r.day: r.phones for r in flow.flow_distinct_phones_approx(spark, d).collect()}
    assert set(got) == set(exact.index)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_quantiles_within_one_percent_rank(spark, data_root):
    d = f"{data_root}/sf0.01"
    lines = _exact_lines(spark, d)
    for r in flow.flow_traffic_quantiles_approx(spark, d).collect():
        b = lines.loc[lines.day == r.day, "bytes"]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            frac = (b <= v).mean()
            assert abs(frac - q) <= 0.01 + 1.0 / len(b)


def test_heavy_hitters_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    valid = flow.valid_flows(flow.flow_lines(spark, d)).select("phone").toPandas()
    n = len(valid)
    counts = valid.groupby("phone").size()
    got = {r.phone: r.est_lines for r in flow.flow_heavy_hitters_approx(spark, d).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[p] >= 0.005 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_similarity_against_brute_force(spark, data_root):
    d = f"{data_root}/sf0.01"
    e = friends.edges(spark, d).toPandas()
    sets = e.groupby("person")["friend"].apply(set).to_dict()
    got = {(r.person_a, r.person_b): r.est_jaccard
           for r in friends.friend_similarity_approx(spark, d).collect()}
    strong = []
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.6:
            strong.append((a, b))
        if (a, b) in got:
            assert j >= 0.3 and abs(got[(a, b)] - j) <= 0.1
    assert sum(p in got for p in strong) >= 0.9 * len(strong)


def test_recommendations_are_unseen_and_ten_per_user(spark, data_root):
    from loglens.plans import ratings
    d = f"{data_root}/sf0.01"
    recs = ratings.rating_recommendation(spark, d)
    latest = ratings.latest_ratings(spark, d)
    assert recs.join(latest, ["user_id", "movie_id"]).isEmpty()
    movies = latest.select("movie_id").distinct().count()
    per_user = {r.user_id: r["count"] for r in recs.groupBy("user_id").count().collect()}
    seen = {r.user_id: r["count"] for r in latest.groupBy("user_id").count().collect()}
    assert set(per_user) == set(seen)
    assert all(n == min(10, movies - seen[u]) for u, n in per_user.items())


def test_recommendation_lists_stay_near_what_a_user_has_seen():
    for most in (1, 16, 17, 5000):
        tiers = seen_tiers(most)
        for seen in range(1, most + 1):
            (up_to,) = [high for low, high in tiers if low < seen <= high]
            assert seen <= up_to <= max(16, 4 * seen)
