"""The hot item ranking in SQL, against counts taken one view at a time; the rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tidemark.plans import sql_ranking

START = 1_762_128_000  # a full hour


def test_first_and_final_rankings_count_views_on_time_and_late(spark):
    random.seed(11)
    views = [(i, "pv", random.randrange(9), START + 30 * i - random.choice([0, 0, 5, 400, 2500, 5000])) for i in range(400)]
    log = spark.createDataFrame(views, "seq long, behavior string, item_id long, epoch_s long")
    log.withColumn("ts", F.timestamp_seconds("epoch_s")).createOrReplaceTempView("made_up_log")
    first, final, newest = Counter(), Counter(), None
    for _, _, item, t in views:
        for end in range(t - t % 300 + 300, t - t % 300 + 3900, 300):
            final[end, item] += 1
            first[end, item] += newest is None or newest < end
        newest = t if newest is None else max(newest, t)

    def top(counts: Counter) -> set[tuple]:
        of: dict[int, list] = {}
        for (end, item), n in counts.items():
            of.setdefault(end, []).append((-n, item))
        return {(end, k, item, -n) for end, found in of.items() for k, (n, item) in enumerate(sorted(x for x in found if x[0])[:5], 1)}

    rows = sql_ranking.hot_items_sql_changelog(spark, "made_up_log").withColumn("window_end", F.unix_seconds("window_end")).collect()
    standing: set[tuple] = set()
    for step, wanted in ((0, top(first)), (1, None), (2, top(final))):
        for r in (r for r in rows if r["step"] == step):
            (standing.add if r["is_add"] else standing.remove)(tuple(r)[2:])
        assert wanted is None or standing == wanted
    assert top(first) != top(final)


def test_views_are_not_copied_into_their_windows(spark, capsys):
    log = spark.createDataFrame([(1, "pv", 5, START)], "seq long, behavior string, item_id long, epoch_s long")
    log.withColumn("ts", F.timestamp_seconds("epoch_s")).createOrReplaceTempView("made_up_log")
    ranking = sql_ranking.hot_items_sql(spark, "made_up_log")
    assert ranking.count() == 12
    ranking.explain()
    assert "Expand" not in capsys.readouterr().out
