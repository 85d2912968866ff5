"""Network queries against brute-force versions computed in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import numpy as np
import pytest

from reelframe import jobs
from reelframe.operators import graph
from reelframe.plans import network
from reelframe.sources.catalog import Catalog

from .builders import crew, nm, tt
from .oracle import duckdb_rows

CREDIT_PAIRS = """
SELECT DISTINCT tconst, nconst FROM (
  SELECT tconst, unnest(list_concat(coalesce(directors, []), coalesce(writers, []))) AS nconst FROM title_crew
) WHERE nconst IS NOT NULL AND nconst <> ''
"""


def _graph(folder):
    by_title = defaultdict(set)
    nodes = set()
    for t, n in duckdb_rows(folder, CREDIT_PAIRS)[1]:
        by_title[t].add(n)
        nodes.add(n)
    weights = defaultdict(lambda: defaultdict(int))
    for people in by_title.values():
        people = sorted(people)
        for i, a in enumerate(people):
            for b in people[i + 1 :]:
                weights[a][b] += 1
                weights[b][a] += 1
    return nodes, weights


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_components_match_union_find(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    nodes, weights = _graph(folder)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, nbrs in weights.items():
        for b in nbrs:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    expected = {}
    for group in members.values():
        for n in group:
            expected[n] = (min(group), len(group))
    got = {r.nconst: (r.component, r.size) for r in jobs.collaboration_components(spark, folder).collect()}
    assert got == expected


def test_components_come_with_their_sizes(spark, monkeypatch):
    """A busy person, a chain and someone alone, where the first numbering gives all people the same number."""
    numbering, seeds = graph.F.xxhash64, []

    def clashing_at_first(*columns):
        seeds.append(columns[0])
        return graph.F.lit(7).cast("long") if len(seeds) == 1 else numbering(*columns)

    monkeypatch.setattr(graph.F, "xxhash64", clashing_at_first)
    star = [(tt(i), nm(p)) for i in range(40) for p in (50, 100 + i)]
    chain = [(tt(200 + i), nm(300 + i + k)) for i in range(30) for k in (0, 1)]
    credits = spark.createDataFrame([*star, *star[:9], *chain, (tt(900), nm(7))], "tconst string, nconst string")
    got = {r.nconst: (r.component, r.size) for r in graph.connected_components(credits).collect()}
    expected = {p: (nm(50), 41) for _, p in star} | {p: (nm(300), 31) for _, p in chain} | {nm(7): (nm(7), 1)}
    assert got == expected and len(seeds) == 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_degrees_match_bfs(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    nodes, weights = _graph(folder)
    start = "nm0000007"
    expected = {}
    if start in nodes:
        expected[start] = 0
        queue = deque([start])
        while queue:
            u = queue.popleft()
            for v in weights[u]:
                if v not in expected:
                    expected[v] = expected[u] + 1
                    queue.append(v)
    got = {r.nconst: r.degree for r in jobs.separation_degrees(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_rank_matches_power_iteration(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    nodes, weights = _graph(folder)
    order = sorted(nodes)
    index = {n: i for i, n in enumerate(order)}
    n = len(order)
    src, dst, w = [], [], []
    total = np.zeros(n)
    for u, nbrs in weights.items():
        for v, c in nbrs.items():
            src.append(index[u])
            dst.append(index[v])
            w.append(float(c))
            total[index[u]] += c
    src, dst, w = np.array(src, dtype=int), np.array(dst, dtype=int), np.array(w)
    dangling = total == 0
    s = np.full(n, 1.0 / n)
    for _ in range(3000):
        flow = np.zeros(n)
        np.add.at(flow, dst, s[src] * w / total[src])
        nxt = 0.15 / n + 0.85 * (flow + s[dangling].sum() / n)
        done = np.abs(nxt - s).max() < 1e-16
        s = nxt
        if done:
            break
    got = {r.nconst: r.score for r in jobs.person_rank(spark, folder).collect()}
    assert set(got) == set(order)
    worst = max(abs(got[name] - s[i]) / s[i] for name, i in index.items())
    assert worst <= 1e-3


def test_graph_rounds_with_hot_people_split_out(spark, data_root):
    """The same answers when heavily credited people are joined by broadcast."""
    from reelframe.operators import graph as G
    from reelframe.operators import relational as R
    from reelframe.sources.catalog import Catalog

    folder = f"{data_root}/sf0.001"
    credits = R.credits(Catalog(spark, folder).title_crew)
    plain = {r.nconst: r.component for r in G.connected_components(credits).collect()}
    split = {r.nconst: r.component for r in G.connected_components(credits, hot_min_rows=1).collect()}
    assert split == plain
    start = "nm0000007"
    assert sorted(G.bfs_degrees(credits, start, hot_min_rows=1).collect()) == sorted(G.bfs_degrees(credits, start).collect())
    a = {r.nconst: r.score for r in G.weighted_pagerank(credits).collect()}
    b = {r.nconst: r.score for r in G.weighted_pagerank(credits, hot_min_rows=1).collect()}
    assert set(a) == set(b) and all(abs(a[k] - b[k]) <= 1e-9 * a[k] for k in a)


def plain_cores(links):
    """Peel off the people with the fewest links left, again and again."""
    left, cores, k = {a: set(b) for a, b in links.items()}, {}, 0
    while left:
        person = min(left, key=lambda p: len(left[p]))
        k = max(k, len(left[person]))
        cores[person] = k
        for other in left.pop(person):
            left[other].discard(person)
    return cores


def shared_title_links(rows, min_titles):
    counts, crews = {}, {}
    for tconst, directors, writers in rows:
        crews.setdefault(tconst, set()).update(p for p in [*(directors or ()), *(writers or ())] if p)
    for people in crews.values():
        for a in people:
            for b in people - {a}:
                counts[a, b] = counts.get((a, b), 0) + 1
    links = {}
    for (a, b), n in counts.items():
        if n >= min_titles:
            links.setdefault(a, set()).add(b)
    return links


def test_cores_match_plain_peeling(spark, data_root):
    rng = random.Random(4)
    made_up = [(f"tt{i}", rng.sample([*range(40)], rng.randint(0, 6)), None) for i in range(600)]
    made_up = [(t, [f"nm{min(p, rng.randrange(40))}" for p in people], w) for t, people, w in made_up]
    catalog = Catalog(spark, f"{data_root}/odd").title_crew
    for table, rows in ((crew(spark, made_up), made_up), (catalog, map(tuple, catalog.collect()))):
        links = shared_title_links(rows, 3)
        got = {r["nconst"]: (r["core"], r["links"]) for r in network.crew_cores(table).collect()}
        assert got == {p: (core, len(links[p])) for p, core in plain_cores(links).items()} and len(got) > 30
