"""Where addresses lead, on small made-up chains and against a step-by-step walk."""

from __future__ import annotations

import random

from tidemark.operators.redirects import final_pages, targets

LINKS = "url string, target string"


def _walk(links: dict) -> dict:
    found = {}
    for url in links:
        path = [url]
        while links.get(path[-1]) and links[path[-1]] not in path:
            path.append(links[path[-1]])
        back = links.get(path[-1])
        found[url] = (min(path[path.index(back):]), True) if back else (path[-1], False)
    return found


def _final(spark, links: dict) -> dict:
    rows = final_pages(spark.createDataFrame(list(links.items()), LINKS)).collect()
    assert len(rows) == len(links)
    return {r.url: (r.final_url, r.ends_in_loop) for r in rows}


def test_last_fetch_decides_and_redirects_come_first(spark):
    rows = [
        (1, "a#top", "b", None), (2, "a", "", "c#x"), (3, "b", "d", "e"), (4, "c", None, None), (5, "d", None, "d#self"), (6, "e", "#x", None),
    ]
    fetches = spark.createDataFrame(rows, "fetch_id long, url string, redirect_to string, canonical string")
    assert {tuple(r) for r in targets(fetches).collect()} == {("a", "c"), ("b", "d"), ("c", None), ("d", None), ("e", None)}


def test_long_chain_long_way_into_a_loop_and_crowd(spark):
    links = {f"c{i:03}": f"c{i + 1:03}" for i in range(70)}
    links |= {f"t{i:03}": f"t{i + 1:03}" for i in range(40)} | {"t040": "z3", "z3": "z1", "z1": "z2", "z2": "z3"}
    links |= {f"r{i}": "home" for i in range(300)} | {"home": "start", "start": None}
    assert _final(spark, links) == _walk(links)


def test_random_links_match_a_walk(spark):
    rng = random.Random(5)
    names = [f"p{i:03}" for i in range(400)]
    links = {n: rng.choice([None, *rng.sample(names, 3)]) for n in names}
    links = {n: t if t != n else None for n, t in links.items()}
    assert _final(spark, links) == _walk(links)


def test_no_fetches(spark):
    assert _final(spark, {}) == {}
