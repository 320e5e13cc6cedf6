"""The source audit against a plain count of all terms, over rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tomeflow.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, value int, term string"


def expected(rows, top):
    count, held, groups = defaultdict(Counter), defaultdict(Counter), {}
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        count[lang, source].update(terms)
        held[lang].update(set(terms))
        groups[lang, source] = None
    found = []
    for lang, source in groups:
        kept = [t for t, n in held[lang].items() if n >= 3]
        others = [s for l, s in groups if l == lang]

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        p, q = shares(count[lang, source]), shares(sum((count[lang, s] for s in others), Counter()))
        pairs = []
        for other in others:
            if other != source:
                o = shares(count[lang, other])
                pairs.append((other, sum((p[t] - o[t]) ** 2 // o[t] for t in kept)))
        terms = [(t, (p[t] - q[t]) ** 2 // q[t]) for t in kept if count[lang, source][t] and p[t] > q[t]]
        for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
            items.sort(key=lambda i: (-i[1], i[0].encode()))
            found += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(items[:limit], 1)]
    return sorted(found)


@pytest.mark.parametrize(("range_terms", "held_bytes"), [(100_000, 1 << 27), (7, 1_000)])
def test_audit_equals_a_plain_count(spark, range_terms, held_bytes):
    draw = random.Random(6)
    words = ["".join(draw.choice("abAéß本") for _ in range(draw.randrange(1, 5))) for _ in range(60)]
    text = lambda: draw.choice([" ", "1", "\n", "[x]"]).join(draw.choices(words, range(60, 0, -1), k=draw.randrange(40)))
    rows = [(i, text(), draw.choice(["en", "de", None]), draw.choice(["a", "b", "c", "É", None]), 1, "t") for i in range(120)]
    rows += [(1, None, "en", "a", 1, "t"), (1, "", "en", "silent", 1, "t"), (2, "alone", "xx", "one", 1, "t"), (3, "other", "xx", "two", 1, "t"), (4, "a" * 5_000, "en", "b", 1, "t")]
    rows += [rows[0]] * 3
    found = source_divergence.audit_sources(spark.createDataFrame(rows, SCHEMA), top=9, range_terms=range_terms, held_bytes=held_bytes)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == expected(rows, 9)


def test_transducer_numbers_terms_and_shares_endings():
    terms = sorted({"".join(random.Random(i).choices("abc", k=i % 7 + 1)) + end for i in range(300) for end in ("ing", "ed", "")})
    built = source_divergence.build_transducer([t.encode() for t in terms])
    assert len(built["finals"]) < sum(map(len, terms)) / 10
    row = {"lang": "en", "first": terms[0].encode(), "base": 5, **{name: array.tobytes() for name, array in built.items()}}
    known = source_divergence.Transducers([row])
    assert known.ordinals("en", pa.array(terms, pa.large_string())).tolist() == list(range(5, 5 + len(terms)))
    assert known.ordinals("en", pa.array(["", "zzz", terms[3] + "q", "ingx"], pa.large_string())).tolist() == [-1] * 4
    assert known.ordinals("de", pa.array(terms, pa.large_string())).max() == -1


def test_empty_table(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
