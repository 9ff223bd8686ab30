"""Repeated passages, benchmark items and edit fingerprints against plain comparisons."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from basketry.llm import contamination, edit_fingerprints, repeated_passages


def some_words(rng, count):
    return [f"w{rng.randrange(5000)}" for _ in range(count)]


def test_repeated_passages_are_found_where_they_stand(make_documents, clashing):
    rng = random.Random(5)
    shared, short = some_words(rng, 70), some_words(rng, 40)
    rows = [(90, None), (91, ""), (92, "few words")]
    places = {}
    for doc in range(12):
        before = some_words(rng, rng.randrange(200))
        rows.append((doc, " ".join(before + shared + some_words(rng, 30) + short)))
        places[doc] = len(before)
    twice = some_words(rng, 60)
    rows.append((50, " ".join(twice + some_words(rng, 9) + twice)))
    found = repeated_passages.repeated_passages(clashing(make_documents(rows))).collect()
    assert sorted(r.doc_id for r in found) == sorted(places)
    for r in found:
        # An end may lie one word too far.
        assert places[r.doc_id] - 1 <= r.start_word <= places[r.doc_id]
        assert places[r.doc_id] + 70 <= r.start_word + r.n_words <= places[r.doc_id] + 71
        assert r.other_doc_id in places and r.other_doc_id != r.doc_id


def test_benchmark_items_need_question_and_answer(spark, make_documents, clashing):
    rng = random.Random(6)
    items = {i: some_words(rng, 20 + i) for i in range(30)}
    benchmark = spark.createDataFrame(
        [(i, " ".join(w)) for i, w in items.items()] + [(98, None), (99, " ")], "item_id long, text string")
    rows, expected = [(900, None), (901, ""), (902, "w1 " * 500)], set()
    for item, words in items.items():
        around = some_words(rng, 300)
        rows.append((item, " ".join(around + words + around)))
        expected.add((item, item))
        # The question without its answer is no match.
        rows.append((100 + item, " ".join(around + words[:len(words) // 2] + around)))
    documents = clashing(make_documents(rows))
    found = contamination.contaminated(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert all(r.score >= contamination.MIN_SCORE and r.answer_overlap == 1 for r in found)
    clean = contamination.clean_documents(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r[0] for r in clean.collect()} == {i for i, _ in rows} - set(items)
    assert contamination.contaminated(documents, benchmark.limit(0)).count() == 0
    assert contamination.clean_documents(documents, benchmark.limit(0)).count() == len(rows)


def test_passes_of_any_size_find_what_a_plain_search_finds(spark, make_documents):
    rng = random.Random(16)
    words = [f"w{i}" for i in range(400)]
    items = [(i, rng.choices(words, k=rng.randrange(12, 60))) for i in range(40)]
    rows = [(doc, " ".join(rng.choices(words, k=150) + items[rng.randrange(40)][1][rng.choice([0, 0, 6]):]
                           + rng.choices(words, k=90))) for doc in range(60)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    # An item is there if most of its words stand in order in some stretch of its length.
    expected = set()
    for doc, text in rows:
        found = text.split()
        for item, ws in items:
            parts, room = contamination._question_and_answer(ws), max(2, len(ws) // 5)
            if any(all(contamination._in_order(part, found[at:at + len(ws) + 2 * room]) >= 0.8 for part in parts)
                   for at in range(0, len(found))):
                expected.add((doc, item))
    results = [{(r.doc_id, r.item_id): round(r.score, 9) for r in contamination.contaminated(
        make_documents(rows), benchmark, size).collect()} for size in (10**6, 300, 1)]
    assert results[0] == results[1] == results[2] and set(results[0]) == expected
    clean = contamination.clean_documents(make_documents(rows), benchmark, 300).collect()
    assert {r.doc_id for r in clean} == {doc for doc, _ in rows} - {doc for doc, _ in expected}


def test_words_before_a_common_footer_are_found_in_small_batches(spark, make_documents):
    rng = random.Random(9)
    footer = some_words(rng, 45)
    shared = [some_words(rng, 10) for _ in range(30)]
    rows = [(doc, " ".join(some_words(rng, 40) + (shared[doc % 300] if doc % 300 < 30 else some_words(rng, 10))
                           + footer + some_words(rng, 40))) for doc in range(600)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "20")
    try:
        found = repeated_passages.repeated_passages(make_documents(rows)).collect()
    finally:
        spark.conf.set(size, before)
    assert {(r.doc_id, r.other_doc_id) for r in found} == {
        (doc, (doc + 300) % 600) for doc in range(600) if doc % 300 < 30}


@pytest.mark.parametrize("changed, found", [
    ([14], True), ([33], True), ([14, 33], True), (range(28, 38), False), (range(29, 38, 2), False)])
def test_lightly_edited_benchmark_items_are_found(changed, found):
    rng = random.Random(7)
    items = [(i, some_words(rng, 38)) for i in range(20)]
    index = contamination.ItemIndex(items)
    edited = list(items[3][1])
    for place in changed:
        edited[place] = "other"
    text = " ".join(some_words(rng, 90) + edited + some_words(rng, 90))
    assert [item for item, *_ in contamination.matches(text, index)] == [3] * found


def test_block_bounds_lose_no_item():
    rng = random.Random(8)
    index = contamination.ItemIndex([(i, [f"w{rng.randrange(60)}" for _ in range(12)]) for i in range(50)])
    starts, items, shares = index.postings
    numbers = contamination.np.array([rng.randrange(-1, len(index.words)) for _ in range(4000)])
    passages = contamination._passages(numbers, 24)
    expected = set()
    for row, passage in enumerate(passages):
        scores = contamination.np.zeros(50)
        for word in passage[passage >= 0]:
            span = slice(starts[word], starts[word + 1])
            scores[items[span]] += shares[span]
        expected |= {(row, i) for i, s in enumerate(scores) if s >= contamination.MIN_SCORE}
    assert expected and {(r, i) for r, i, _ in index.search(passages)} == expected


@pytest.mark.parametrize("length", [300, 5000])
def test_fingerprints_follow_edits(spark, length):
    rng = random.Random(length)
    rows = []
    for i in range(40):
        text = "".join(rng.choice("abcdefghij klmno") for _ in range(length))
        at = rng.randrange(length - 10)
        other = "".join(rng.choice("abcdefghij klmno") for _ in range(length))
        rows.append((i, text, text, text[:at] + "xyz" + text[at + 1:], other))
    rows.append((99, None, "", "", "a"))
    marked = edit_fingerprints.fingerprinted(
        spark.createDataFrame(rows, "id long, a string, same string, near string, far string"),
        "a", "same", "near", "far")
    like = marked.where("id < 99").select(*[
        F.avg(edit_fingerprints.likeness(F.col("a"), F.col(c))).alias(c) for c in ("same", "near", "far")]).first()
    assert like.same == 1 and like.near > 0.7 and like.far < 0.1
    assert marked.where("id = 99 and a = same").count() == 1


def plain_fingerprint(text):
    """One character after the other, and every sampled step looked up on its own."""
    stay, _, records = edit_fingerprints._steps()
    step, ends = 0, []
    for character in text:
        step += int(stay[ord(character) % 61 * 16384 + step % 16384])
        ends.append(step)
    signs = []
    for record in records:
        sampled = max(r for r in record.tolist() if r < max(step, 1))
        shown = next((c for c, end in zip(text, ends) if end > sampled), "\0")
        signs.append((ord(shown) + 1) * 0x9E3779B97F4A7C15 % 2**64 >> 56)
    return bytes(signs).hex()


def test_walking_texts_together_changes_nothing():
    rng = random.Random(8)
    texts = ["".join(rng.choice("abcdef é😀") for _ in range(n))
             for n in [0, 1, 2, 63, 64, 65, 127, 128, 129, 1000, *(rng.randrange(300) for _ in range(60))]]
    edited = [t[:len(t) - k % 50] + "xyz" * (k % 3) for k, t in enumerate(texts)]
    other = texts[1:] + texts[:1]
    found = edit_fingerprints.fingerprints(texts, edited, other)
    assert found == [[plain_fingerprint(t) for t in column] for column in (texts, edited, other)]
    assert edit_fingerprints.fingerprints([]) == [[]]
