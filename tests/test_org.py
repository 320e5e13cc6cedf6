import random
from collections import Counter

import pytest

from tomeflow.operators.hierarchy import ancestor_chains, subtree_totals
from tomeflow.plans import org

from .oracle import assert_same

CASES = [
    (org.org_paths, org.ORG_PATHS_SQL),
    (org.team_salary_totals, org.TEAM_SALARY_TOTALS_SQL),
    (org.org_report, org.ORG_REPORT_SQL),
    (org.mentees_of_author, org.MENTEES_OF_AUTHOR_SQL),
    (org.authors_without_books, org.AUTHORS_WITHOUT_BOOKS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), folder, sql)


def _brute_ancestors(parent, nodes=None):
    out = {}
    for node in nodes or parent:
        seen, cur = [], parent[node]
        while cur is not None and cur in parent and cur != node and cur not in seen:
            seen.append(cur)
            cur = parent[cur]
        out[node] = seen
    return out


def test_chains_match_brute_force_with_cycles_and_deep_chain(spark):
    # A 70-level chain, a 3-cycle with a tail hanging off it, a missing parent and a root.
    parent = {1: None}
    for i in range(2, 72):
        parent[i] = i - 1
    parent.update({100: 101, 101: 102, 102: 100, 103: 100, 104: 103, 200: 999, 201: 200})
    df = spark.createDataFrame(list(parent.items()), "id bigint, parent bigint")
    chains = ancestor_chains(df, "id", "parent")
    got = {r["id"]: [e["id"] for e in r["chain"]] for r in chains.collect()}
    assert got == _brute_ancestors(parent)
    ends = {r["id"]: r["chain_end"] for r in chains.collect()}
    assert ends[71] == "root" and ends[104] == "cycle" and ends[201] == "missing" and ends[1] == "root"
    totals = {r.id: r.people for r in subtree_totals(df, "id", "parent", []).collect()}
    assert totals == Counter(a for chain in got.values() for a in chain) and totals[100] == 4


def test_totals_of_deep_chains_and_cycles_match_brute_force(spark):
    draw = random.Random(9)
    depth = 40
    # A deep chain, cycles of several lengths with trees below them, and a random forest.
    parent = {i: i - 1 if i else None for i in range(depth)}
    cycles = [[20_000], [20_001, 20_002], list(range(20_010, 20_015))]
    parent.update({m: c[(i + 1) % len(c)] for c in cycles for i, m in enumerate(c)})
    parent.update({i: draw.choice([*range(20_010, 20_015), 20_000, 20_002, 77_777, None, *range(30_000, i)]) for i in range(30_000, 30_040)})
    value = {i: draw.choice([None, 1, 5]) for i in parent}
    rows = subtree_totals(spark.createDataFrame([(i, p, value[i]) for i, p in parent.items()], "id long, boss long, pay int"), "id", "boss", ["pay"]).collect()
    people, pay, below = Counter({i: depth - 1 - i for i in range(depth - 1)}), {}, None
    for i in range(depth - 1, 0, -1):
        below = below if value[i] is None else (below or 0) + value[i]
        pay[i - 1] = below
    for i in [i for i in parent if i >= depth]:
        for a in _brute_ancestors(parent, [i])[i]:
            people[a] += 1
            pay[a] = pay.get(a) if value[i] is None else (pay.get(a) or 0) + value[i]
    assert {r.id: (r.people, r.pay) for r in rows} == {a: (people[a], pay[a]) for a in people}
