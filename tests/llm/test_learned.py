"""Languages, quality grades and licences on texts that were not learned from."""

from __future__ import annotations

import os
import random
from itertools import product

from basketry.llm import language, licenses, quality


def test_held_out_languages(spark, small):
    documents = spark.read.parquet(os.path.join(small, "documents.parquet"))
    lang = {r.doc_id: r.lang for r in documents.collect()}
    found = language.document_languages(documents.selectExpr("*", "'x' as score")).collect()
    assert len(found) == len(lang)
    judged = [r.lang_pred == lang[r.doc_id] for r in found
              if r.held_out and lang[r.doc_id] and r.lang_pred != language.UNKNOWN]
    assert sum(judged) >= 0.9 * len(judged) > 0
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_without_letters_or_labels_are_unknown(make_documents):
    assert language.document_languages(make_documents([])).count() == 0
    found = language.document_languages(make_documents(
        [(i, "the cat sat on the mat") for i in range(20)] + [(50, None), (51, ""), (52, "12 :-)")])).collect()
    assert {r.doc_id for r in found if r.lang_pred == language.UNKNOWN} == {50, 51, 52}


def test_nothing_learned_means_unknown(spark):
    rows = [(i, "the cat sat on the mat", None) for i in range(9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {(r.lang_pred, r.score) for r in language.document_languages(df).collect()} == {("und", 0.0)}


def test_numerals_and_signs_are_no_letters():
    assert language.words_of("x\u00b2 \u00bd \u2167 12 _ Stra\u00dfe-b\u2167c") == ["x", "stra\u00dfe", "b", "c"]
    assert language.words_of("\u00b2\u00bd\u2167 3") == []


def test_a_rare_language_is_learned(spark):
    # Two made-up languages; one has a fiftieth of the documents.
    rng = random.Random(2)
    words = {"aa": [a + "a" + b for a in "bdfgklm" for b in "nrst"], "oo": [a + "o" + b for a in "pzvwkth" for b in "lmgd"]}
    rows = [(i, " ".join(rng.choices(words["oo" if i % 50 == 0 else "aa"], k=30)), "oo" if i % 50 == 0 else "aa")
            for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labelled = df.where(~language.is_held_out(df.doc_id))
    drawn = {r["lang"]: r["count"] for r in language.training_ids(labelled, 20).groupBy("lang").count().collect()}
    assert drawn == {"aa": 20, "oo": 20}
    found = language.document_languages(df).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] for r in found)


def plain_chances(evidence, transitions):
    """Every labelling of one short text, weighed one by one."""
    size, states = evidence.shape
    chances = language.np.zeros_like(evidence)
    for labels in product(range(states), repeat=size):
        weight = language.np.exp(sum(evidence[i, s] for i, s in enumerate(labels))
                                 + sum(transitions[a, b] for a, b in zip(labels, labels[1:])))
        # The word before the first one may be in any language.
        weight *= language.np.exp(transitions[:, labels[0]]).sum()
        for i, s in enumerate(labels):
            chances[i, s] += weight
    return chances / chances.sum(axis=1, keepdims=True)


def test_word_chances_equal_the_sum_over_all_labellings():
    np = language.np
    rng = np.random.default_rng(1)
    sizes, transitions = np.array([1, 6, 3]), rng.normal(size=(3, 3))
    evidence = rng.normal(size=(10, 3))
    found = language.word_chances(evidence, sizes, transitions)
    expected = np.concatenate([plain_chances(part, transitions) for part in np.split(evidence, [1, 7])])
    assert np.allclose(found, expected)


def test_grades_reject_what_the_ratings_reject(spark, make_documents, clashing):
    # The texts and the abuse word are made up for the test.
    rng = random.Random(4)
    words = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in "nrst"]

    def text(abusive):
        found = [rng.choice(words) for _ in range(60)]
        return " ".join(found[:30] + ["grobnik"] * abusive + found[30:])

    rated = [(i, text(i % 4 == 0)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 4 == 0)) for i in range(600)]
                                   + [(5000, None, 1)], "doc_id long, quality long, toxic long")
    model = quality.fit_grades(make_documents(rated), labels)
    fresh = [(i, text(i % 3 == 0)) for i in range(90)] + [(100, None), (101, ""), (102, "a " * 50_000)]
    documents = clashing(make_documents(fresh))
    graded = {r.doc_id: r for r in quality.graded_documents(documents, model).collect()}
    assert [graded[i].keep for i in range(90)] == [i % 3 != 0 for i in range(90)]
    assert all(0 <= r.expected_grade <= 2 for r in graded.values()) and len(graded) == len(fresh)
    kept = quality.kept_documents(documents, model)
    assert kept.columns == documents.columns
    assert {r[0] for r in kept.collect()} == {i for i, r in graded.items() if r.keep}


def test_abuse_in_a_rarely_rated_language_is_rejected():
    # The texts and the abuse words are made up for the test.
    rng = random.Random(12)
    abuse = {"a": ["grobnik", "smurgel", "flotzer"], "o": ["bradoso", "tilcono", "mortevo"]}
    words = {v: [a + v + b + v + c for a in "bdfgklm" for b in "nrstpz" for c in "lmnrst"] for v in abuse}

    def text(language, abusive):
        found = rng.choices(words[language], k=60)
        return quality.features(" ".join(found + rng.sample(abuse[language], 2) * abusive))

    # Ten abusive documents are rated in the rare language, a hundred in the other.
    rated = [(text("a", i % 6 == 0), i % 6 != 0) for i in range(600)]
    rated += [(text("o", i % 6 == 0), i % 6 != 0) for i in range(60)]
    model = quality.train_grades([quality.np.array(slots) for slots, _ in rated],
                                 quality.np.array([2 * sound for _, sound in rated]))
    for language in abuse:
        for abusive in (True, False):
            scores = quality.np.array([model.weights[text(language, abusive)].sum() for _ in range(100)])
            kept = (model.tails(scores)[:, -1] >= quality.KEEP_PROBABILITY).mean()
            assert kept <= 0.05 if abusive else kept >= 0.95


def test_everything_is_kept_without_ratings(make_documents, spark):
    labels = spark.createDataFrame([], "doc_id long, quality long, toxic long")
    documents = make_documents([(1, "a text"), (2, None)])
    assert quality.kept_documents(documents, quality.fit_grades(documents, labels)).count() == 2


# Statements that the classifier was not trained on, by family; made up for the test.
STATED = {
    "apache": ["The toolkit comes with an Apache-2.0 licence.", "Use it as the Apache License, Version 2.0 allows."],
    "agpl": ["The server may be used under the GNU Affero General Public License only."],
    "bsd": ["We chose the BSD 3-Clause License for this library.", "It carries a 2-clause BSD license."],
    "cc-by": ["Photos: Creative Commons Attribution 4.0 International License.", "Text is CC BY 4.0 unless noted."],
    "cc-by-nc": ["The maps may be shared as CC BY-NC 4.0."],
    "cc-by-sa": ["Articles carry the CC-BY-SA 4.0 license.", "This work is licensed under the Creative Commons\n"
                 "Attribution-ShareAlike 4.0 International License."],
    "cc0": ["The data set is offered as CC0 1.0 Universal."],
    "epl": ["All plug-ins fall under the Eclipse Public License v2.0.", "SPDX-License-Identifier: EPL-2.0"],
    "gpl": ["It is free software under the GNU General Public\nLicense, version 3 or later.", "GNU GPL version 2 applies."],
    "isc": ["SPDX-License-Identifier: ISC License", "The parser is offered with the ISC license."],
    "lgpl": ["Link to it freely: GNU Lesser General Public License."],
    "mit": ["SPDX-License-Identifier: MIT License", "Copyright 2020 A. Author, MIT license."],
    "mpl": ["Each file is under the Mozilla Public\nLicense, v. 2.0."],
    "proprietary": ["Copyright 2021 Example Ltd. All rights reserved."],
}
MENTIONS = ["She showed her driving licence to the officer.", "The licence of the pub was renewed for a year.",
            "A new copyright law was debated.", "Their fishing licences cost more than the boat."]


def test_licences_stated_in_other_words_are_found(make_documents, clashing):
    stated = [(family, text) for family, found in STATED.items() for text in found]
    rows = [(i, f"An opening line about boats.\n{text}\nThe end, by the sea.") for i, (_, text) in enumerate(stated)]
    rows += [(100 + i, text) for i, text in enumerate(MENTIONS)] + [(200, None), (201, "")]
    found = {}
    for r in licenses.license_paragraphs(clashing(make_documents(rows))).collect():
        found.setdefault(r.doc_id, set()).add(r.family)
    right = [family in found.get(i, ()) and found[i] <= {family, licenses.UNKNOWN} for i, (family, _) in enumerate(stated)]
    assert sum(right) >= 0.9 * len(right), [s for s, ok in zip(stated, right) if not ok]
    assert all(found[100 + i] == {licenses.UNKNOWN} for i in range(len(MENTIONS)))
    assert not {200, 201} & set(found)


def test_licences_in_long_texts_and_repeated_rows(make_documents):
    text = "word " * 50_000 + "\nReleased under the MIT License.\n" + "line\n" * 20_000
    found = licenses.license_paragraphs(make_documents([(1, text), (1, text)])).collect()
    assert [(r.paragraph, r.family) for r in found] == [(1, "mit")] * 2
    assert licenses.license_paragraphs(make_documents([])).count() == 0
