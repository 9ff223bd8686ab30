"""Source departures against plain counting with Python integers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from basketry.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string"


def plain_departures(rows, top):
    uses, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        uses[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    out = []
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= 3]
        groups = {s: c for (g, s), c in uses.items() if g == lang}
        whole = sum(groups.values(), Counter())

        def shares(counts):
            size = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // size for t in kept}

        p_of, common = {s: shares(c) for s, c in groups.items()}, shares(whole)
        for source, p in p_of.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode(), other)
                     for other, q in p_of.items() if other != source]
            terms = [(-((p[t] - common[t]) ** 2 // common[t]), t.encode(), t) for t in kept
                     if groups[source][t] and p[t] > common[t]]
            out += [(lang, source, "pair", item, -v, k + 1) for k, (v, _, item) in enumerate(sorted(pairs))]
            out += [(lang, source, "term", item, -v, k + 1) for k, (v, _, item) in enumerate(sorted(terms)[:top])]
    return sorted(out)


def found(df, **options):
    return sorted(tuple(r) for r in divergence.source_departures(df, **options).collect())


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["the", "The", "été", "ÉTÉ", "x-ray", "naïve", "a1b", "зима", " ", "😀"] + [f"w{c}" for c in "abcdefgh"]
    made = []
    for i in range(260):
        source = "big" if i % 3 == 0 else f"s{draw.randrange(9)}"
        text = " ".join(draw.choice(words[draw.randrange(9):]) for _ in range(draw.randrange(30)))
        made.append((i, text, draw.choice(["en", "fr"]), source))
    made += [(900, None, "en", "silent"), (901, "", None, "a"), (902, "rare words", None, "b"), (903, "the", "en", None)]
    return made + made[:5]


def test_equals_plain_counting(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as TEXT", "1 as term", "2 as _0")
    assert found(df) == plain_departures(rows, 200)


def test_small_blocks_change_nothing(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert found(df, block_sources=2, block_terms=4, top_terms=3) == plain_departures(rows, 3)


def test_counts_may_be_passed_on_early(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)

    def totals(counted):
        return sorted(tuple(r) for r in divergence.term_uses(df, counted).groupBy("lang", "source", "term")
                      .sum("uses", "documents").collect())

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        assert totals(3) == totals(10**9)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table_and_very_long_texts(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == []
    rows = [(i, "word " * 300_000 + f"s{i}", "en", f"s{i % 2}") for i in range(4)]
    assert found(spark.createDataFrame(rows, SCHEMA)) == plain_departures(rows, 200)
