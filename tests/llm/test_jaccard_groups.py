"""The shingle join against a brute-force comparison of all pairs."""

import random

import pytest

from tomeflow.llm import jaccard_groups
from tomeflow.llm.jaccard_groups import similar_documents

SPACES = " \t\n\v\f\r"


def shingles(text, width):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = "".join(" " if c in SPACES else c for c in lowered).split(" ")
    words = [w for w in words if w]
    if 0 < len(words) < width:
        return {tuple(words)}
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, width, percent):
    sets = [(i, shingles(text, width)) for i, text in rows]
    group = {i: i for i, _ in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return sorted((i, len(s), root(i)) for i, s in sets)


def made_up_texts(seed, n=160):
    """Random texts with copies, chains of edits, shared passages and short or empty ones."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(3))
    passage = " ".join(word() for _ in range(60))
    texts = [None, "", " \n", "one", "ONE", "one two", "é\xa0x", "é x"]
    while len(texts) < n:
        kind = draw.random()
        if kind < 0.55 and len(texts) > 12:
            words = (draw.choice(texts[8:]) or "x").split(" ")
            for _ in range(draw.randrange(4)):
                words[draw.randrange(len(words))] = word()
            texts.append(" ".join(words))
        else:
            own = " ".join(word() for _ in range(draw.choice((3, 8, 40, 90, 200))))
            texts.append(f"{passage} {own}" if kind < 0.8 else own)
    ids = draw.sample(range(1000), n)
    return list(zip(ids, texts))


@pytest.mark.parametrize("width,percent,seed", [(4, 85, 1), (5, 80, 2), (2, 60, 3)])
def test_equals_brute_force(spark, width, percent, seed):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in similar_documents(docs, width, percent).collect())
    want = brute_force(rows, width, percent)
    assert got == want
    assert len({c for _, _, c in want}) < len(want) - 20


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(empty).count() == 0
    rows = spark.createDataFrame([(2, "a b c d e f")] * 3 + [(1, "a b c d e f"), (7, None)], "doc_id long, text string")
    assert sorted(r.component_id for r in similar_documents(rows).collect()) == [1, 1, 1, 1, 7]


def test_a_large_group_is_not_opened_for_sets_that_cannot_link(spark, monkeypatch):
    # Two sets hold half of the large group's tokens each; two others link across groups.
    rows = [(i, list(range(100)), 1) for i in range(1, 41)]
    rows += [(50, [*range(50), *range(200, 250)], 50), (51, [*range(50, 100), *range(300, 350)], 51)]
    rows += [(60, list(range(400, 500)), 60), (61, list(range(405, 500)), 61)]
    grouped = spark.createDataFrame(rows, "doc_id long, tokens array<long>, group long")
    kept, stage = {}, jaccard_groups.stage

    def counted(table, path):
        staged = stage(table, path)
        kept[path.rsplit("/", 1)[-1].rsplit("-", 1)[0]] = staged.count()
        return staged

    monkeypatch.setattr(jaccard_groups, "stage", counted)
    links = jaccard_groups._links_between_groups(grouped, 80).collect()
    assert {tuple(sorted(link)) for link in links} == {(60, 61)}
    assert kept == {"open-sets": 2, "token-groups": 195}
