"""Randomized checks against brute force, and identities between jobs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import logins, traffic
from tidemark.operators.grouped import map_sorted_groups
from tidemark.operators.patterns import match_run_then, match_strict_sequence
from tidemark.operators.ranking import top_n
from tidemark.operators.sequence import nearest, prior_max, running_count
from tidemark.operators.windows import windowed_count
from tidemark.sources.tables import distinct_records, tasks_for

BASE = 1_762_128_000


def random_events(seed: int, n: int = 400, keys: int = 4):
    """Dense made-up login events: one hot key, many shared seconds."""
    rnd = random.Random(seed)
    rows = []
    for seq in range(1, n + 1):
        key = 0 if rnd.random() < 0.5 else rnd.randrange(1, keys)
        t = BASE + rnd.randrange(0, 120)
        kind = rnd.choice(["fail", "fail", "fail", "success", None, "FAIL"])
        rows.append((seq, key, kind, t))
    return rows


def frame(spark, rows):
    df = spark.createDataFrame(rows, "seq long, user_id long, event_type string, epoch_s long")
    return df.withColumn("ts", F.timestamp_seconds("epoch_s"))


def by_key(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r[3], r[0])):
        out.setdefault(r[1], []).append(r)
    return out


def brute_bursts(rows, interval=2):
    found = []
    for key, evs in by_key(rows).items():
        open_ = None
        for seq, _, kind, t in evs:
            fail = kind == "fail"
            if open_ and t > open_[0] + interval:
                if open_[1] >= 2:
                    found.append((key, open_[0], open_[2], open_[1]))
                open_ = None
            if open_ is None:
                if fail:
                    open_ = [t, 1, t]
            elif fail:
                open_[1] += 1
                open_[2] = t
            else:
                open_ = None
        if open_ and open_[1] >= 2:
            found.append((key, open_[0], open_[2], open_[1]))
    return sorted(found)


@pytest.mark.parametrize("seed,per_batch", [(1, 10000), (2, 10000), (3, 10000), (4, 2)])
def test_bursts_match_a_sequential_walk(spark, seed, per_batch):
    rows = random_events(seed)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(per_batch))
    try:
        got = _collected_bursts(spark, rows)
    finally:
        spark.conf.set(key, before)
    assert got == brute_bursts(rows)


def _collected_bursts(spark, rows):
    got = logins.login_fail_bursts(frame(spark, rows), bucket="3 seconds")
    got = sorted(
        (r.user_id, int(r.first_ts.timestamp()), int(r.last_ts.timestamp()), r.fail_count)
        for r in got.select(
            "user_id",
            F.unix_timestamp("first_ts").cast("timestamp").alias("first_ts"),
            F.unix_timestamp("last_ts").cast("timestamp").alias("last_ts"),
            "fail_count",
        ).collect()
    )
    return got


@pytest.mark.parametrize("seed", [4, 5])
def test_positions_and_neighbours_across_buckets(spark, seed):
    rows = random_events(seed, n=300)
    df = frame(spark, rows)
    numbered = running_count(df, ["user_id"], "ts", "seq", name="pos", bucket="5 seconds")
    near = nearest(df, ["user_id"], "ts", "seq", direction="previous",
                   where=F.col("event_type") == "fail", name="pf", bucket="5 seconds")
    near = nearest(near, ["user_id"], "ts", "seq", direction="next", name="nx", bucket="5 seconds")
    pos = {r.seq: r.pos for r in numbered.collect()}
    nb = {r.seq: (r.pf.seq if r.pf else None, r.nx.seq if r.nx else None) for r in near.collect()}
    for key, evs in by_key(rows).items():
        last_fail = None
        for i, (seq, _, kind, _) in enumerate(evs):
            assert pos[seq] == i + 1
            nxt = evs[i + 1][0] if i + 1 < len(evs) else None
            assert nb[seq] == (last_fail, nxt)
            if kind == "fail":
                last_fail = seq


def test_prior_max_is_a_prefix_maximum(spark):
    rnd = random.Random(7)
    rows = [(seq, rnd.randrange(0, 1000)) for seq in range(1, 3000)]
    df = spark.createDataFrame(rows, "seq long, v long")
    got = {r.seq: r.p for r in prior_max(df, "seq", "v", "p", block_bits=6, fan_bits=2).collect()}
    best = None
    for seq, v in rows:
        assert got[seq] == best
        best = v if best is None else max(best, v)


@pytest.mark.parametrize("size,slide", [("1 hour", "5 minutes"), ("10 minutes", "5 seconds"), ("60 seconds", "40 seconds")])
def test_pane_counts_equal_native_windows(spark, size, slide):
    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b", None]), BASE + rnd.randrange(0, 5000)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, t long").withColumn("ts", F.timestamp_seconds("t"))
    ours = windowed_count(df, ["k"], "ts", size, slide)
    native = df.groupBy("k", F.window("ts", size, slide).end.alias("window_end")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    assert sorted(map(tuple, ours.collect()), key=repr) == sorted(map(tuple, native.collect()), key=repr)


def test_counts_do_not_depend_on_partitioning(spark):
    rnd = random.Random(3)
    rows = [(seq, 1, rnd.randrange(1, 20), "pv", BASE + rnd.randrange(0, 9000)) for seq in range(1, 800)]
    df = spark.createDataFrame(rows, "seq long, user_id long, item_id long, behavior string, epoch_s long")
    df = df.withColumn("ts", F.timestamp_seconds("epoch_s")).withColumn("category_id", F.lit(1))
    a = sorted(map(tuple, traffic.hot_items(df).collect()))
    b = sorted(map(tuple, traffic.hot_items(df.repartition(7)).collect()))
    assert a == b
    plain = sorted(map(tuple, traffic.page_views(df).collect()))
    salted = sorted(map(tuple, traffic.page_views_salted(df.repartition(3)).collect()))
    assert plain == salted
    total = traffic.item_view_counts(df).agg(F.sum("cnt")).first()[0]
    assert total == 12 * len(rows)


def _group_summary(g: dict) -> list[tuple]:
    t = g["t"].tolist()
    return [(int(g["k"][0]), len(t), int(sum(t)), int(t[0]), t == sorted(t))]


@pytest.mark.parametrize("per_batch", [1, 3, 7, 10000])
def test_sorted_groups_span_batches(spark, per_batch):
    """Every group reaches the function whole and sorted, however batches cut it."""
    rng = random.Random(per_batch)
    # Keys 0..4 hold most rows, so groups span many Arrow batches.
    rows = [(rng.choice([0, 0, 0, 1, 2, 3, 4, rng.randrange(5, 40)]), rng.randrange(1000))
            for _ in range(600)]
    df = spark.createDataFrame(rows, "k long, t long")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(per_batch))
    try:
        got = map_sorted_groups(
            df, ["k"], ["t"], _group_summary, "k long, n long, s long, first long, ordered boolean"
        ).collect()
    finally:
        spark.conf.set(key, before)
    want = {}
    for k, t in rows:
        n, s, first = want.get(k, (0, 0, None))
        want[k] = (n + 1, s + t, t if first is None else min(first, t))
    assert {r.k: (r.n, r.s, r.first) for r in got} == want
    assert len(got) == len(want)
    assert all(r.ordered for r in got)


@pytest.mark.parametrize("seed", [1, 2])
def test_patterns_of_several_steps_match_a_search(spark, seed):
    rows = random_events(seed)
    kinds = ["fail", "fail", "success", "fail"]
    want = set()
    for key, evs in by_key(rows).items():
        for i in range(len(evs) - 3):
            part = evs[i : i + 4]
            if [e[2] for e in part] == kinds and part[-1][3] - part[0][3] < 4:
                want.add((key, part[0][0], part[-1][0]))
    steps = [F.col("event_type") == k for k in kinds]
    got = match_strict_sequence(frame(spark, rows + rows[:40]), "user_id", steps, "4 seconds")
    assert want and {(r["user_id"], r["first_seq"], r["last_seq"]) for r in got.collect()} == want
    single = match_strict_sequence(frame(spark, rows), "user_id", steps[:1])
    assert single.count() == sum(r[2] == "fail" for r in rows)


@pytest.mark.parametrize("seed", [3, 4])
def test_runs_of_any_length_match_a_walk(spark, seed):
    rows = random_events(seed) + [(1000 + i, 9, "fail", BASE + 2 * i) for i in range(90)] + [(2000, 9, "success", BASE + 180)]
    want = set()
    for key, evs in by_key(rows).items():
        run = []
        for e in evs:
            if run and e[3] - run[-1][3] > 2:
                run = []
            if e[2] == "success" and len(run) >= 3:
                want.add((e[0], key, run[0][3] - BASE, len(run)))
            run = [*run, e] if e[2] == "fail" else []
    fail, success = (F.col("event_type") == k for k in ("fail", "success"))
    got = match_run_then(frame(spark, rows + rows[:40]), "user_id", fail, success, "2 seconds", 3).withColumn("at", F.unix_seconds("first_ts") - BASE)
    assert (2000, 9, 0, 90) in want
    assert {(r["seq"], r["user_id"], r["at"], r["run_length"]) for r in got.collect()} == want


def test_bursts_of_any_least_size_match_a_walk(spark):
    rows = random_events(8)
    for least in (2, 3, 5):
        got = logins.login_fail_bursts(frame(spark, rows), min_fails=least)
        sizes = sorted(r["fail_count"] for r in got.collect())
        assert sizes and sizes == sorted(b[3] for b in brute_bursts(rows) if b[3] >= least)
    with pytest.raises(ValueError):
        logins.login_fail_bursts(frame(spark, rows), min_fails=1)


def test_leaving_out_small_counts_keeps_every_ranking(spark):
    rng = random.Random(3)
    # Windows of a few items, of many with equal counts, and of mixed counts.
    rows = [(w, i, rng.choice([1, 1, w + 1, rng.randrange(1, 50)])) for w, size in enumerate([1, 4, 5, 300, 900]) for i in range(size)]
    rows += [(9, i, 7) for i in range(500)]
    counts = spark.createDataFrame(rows, "w int, item long, cnt long")
    ranked = lambda **kw: sorted(map(tuple, top_n(counts, ["w"], "item", 5, **kw).collect()))
    assert ranked(few_groups=True) == ranked()


def test_tasks_follow_the_rows(spark):
    ids = spark.range(1_200_000).withColumnRenamed("id", "seq")
    assert tasks_for(ids) == 3 and tasks_for(ids.limit(0)) == 1
    twice = ids.limit(1000).union(ids.limit(1000))
    dealt = distinct_records(twice, "seq", 7)
    assert dealt.count() == 1000 and dealt.rdd.getNumPartitions() == 7
