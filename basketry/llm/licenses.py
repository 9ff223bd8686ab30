"""Licence statements in documents, recognised with column expressions only.

A logistic regression over word pairs and triples tells licence families apart
from each other and from text that is about licences but grants none. It is
trained here on the ways in which licences are named and granted, combined and
varied. A prediction counts if it is probable enough and the text also holds
enough word pairs of one of the family's names or statements. A line that names a
licence is judged alone first, then together with the lines around it, as
statements are often wrapped.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.tables import texts

UNKNOWN = "unknown"
MIN_PROBABILITY = 0.5
MIN_SHARED = 0.5
# Names of licences, by family. Versions and punctuation are separate words.
NAMES = {
    "agpl": ("gnu affero general public license", "affero gpl", "agpl 3 0", "agpl license"),
    "apache": ("apache license version 2 0", "apache 2 0 license", "apache software license", "apache 2 0"),
    "bsd": ("bsd license", "bsd 3 clause license", "3 clause bsd license", "bsd 2 clause", "bsd style license"),
    "cc-by": ("creative commons attribution 4 0 international license", "cc by 4 0", "cc by 3 0", "cc by license"),
    "cc-by-nc": ("creative commons attribution noncommercial 4 0 international license", "cc by nc 4 0",
                 "creative commons attribution non commercial license", "cc by nc license"),
    "cc-by-sa": ("creative commons attribution sharealike 4 0 international license", "cc by sa 4 0",
                 "creative commons attribution share alike license", "cc by sa license"),
    "cc0": ("cc0 1 0 universal", "cc0 1 0", "creative commons zero", "cc0 public domain dedication"),
    "epl": ("eclipse public license", "eclipse public license v 2 0", "epl 2 0", "epl license"),
    "gpl": ("gnu general public license", "gnu general public license version 3", "gnu gpl", "gpl version 2",
            "gpl 3 0", "gpl license"),
    "isc": ("isc license", "isc licence"),
    "lgpl": ("gnu lesser general public license", "lesser gpl", "lgpl 2 1", "lgpl license"),
    "mit": ("mit license", "mit licence", "mit x11 license"),
    "mpl": ("mozilla public license", "mozilla public license v 2 0", "mpl 2 0"),
    "unlicense": ("the unlicense", "unlicense license"),
}
GRANTS = ("licensed under the", "released under the terms of the", "distributed under the", "available under",
          "this work is licensed under the", "published under", "subject to the terms of the", "license identifier",
          "covered by the", "under the")
# Other words by which a licence is granted, or by which rights are kept.
STATEMENTS = {
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted",),
    "cc0": ("dedicated to the public domain", "waived all copyright and related rights"),
    "gpl": ("you can redistribute it and or modify it under the terms of the gnu general public license",),
    "isc": ("permission to use copy modify and or distribute this software for any purpose is hereby granted",),
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy of this software",),
    "proprietary": ("all rights reserved no part of this publication may be reproduced",
                    "copyright all rights reserved", "unauthorized copying of this file is strictly prohibited"),
    "unlicense": ("free and unencumbered software released into the public domain",),
}
# Text that is about licences but grants none.
OTHER_TEXT = (
    "he renewed his driving license at the office", "the license fee for television will rise",
    "the restaurant lost its license to sell alcohol", "a license is required for fishing here",
    "see the license file for details", "the court heard a copyright case today",
    "the company was granted a license to operate", "copyright law differs between countries",
    "under the terms of the agreement the license ends in may", "license plate number",
    "the general public was not admitted", "permission was granted by the mayor", "licensed under",
    "the license version is not known", "this work is in progress", "the public domain of the city",
    "students at mit need a license for the boat", "an apache helicopter pilot has a license",
    "the bank renewed its public license", "the creative team has a commons room")
# Every statement above contains one of these, so no other text can match one.
_NAMED = (r"(?i)licen[sc]e|copyright|\b[al]?gpl|\bepl\b|\bmpl\b|\bcc0\b|\bcc.by\b|creative\W+commons|public\W+domain"
          r"|apache\W+2|\bbsd\b|rights\W+reserved|redistribution\W+and\W+use|permission\W+(is|to)\b"
          r"|unauthorized\W+copying")
_SEED = 11


def license_paragraphs(documents: DataFrame) -> DataFrame:
    """doc_id, paragraph (number of the line), family, probability and shared.

    One row per line that names a licence, ``unknown`` where no family is both
    probable and confirmed. A wrapped statement is found at its first such line.
    ``shared`` is the share of word pairs of the family's closest name or statement
    found in the text. Null and empty texts have no rows; repeated rows repeat
    theirs; other columns are ignored.
    """
    families, weights, temperature = fitted()
    # Both tables are constants, parsed once.
    table = F.from_json(F.lit(json.dumps(weights)), "map<string,array<double>>")
    templates = F.from_json(F.lit(json.dumps(
        {family: [sorted(_plain_runs(t.split(), (2,))) for t in found] for family, found in templates_of().items()})),
        "map<string,array<array<string>>>")
    named = (texts(documents).where(F.col("text").rlike(_NAMED))
             .select("doc_id", F.split("text", "\\R").alias("lines"))
             .select("doc_id", F.explode(_candidates(F.col("lines"))).alias("c"))
             .select("doc_id", "c.paragraph", "c.texts"))
    zero = F.array(*[F.lit(0.0)] * len(families))

    def powers(runs: Column) -> Column:
        found = F.filter(F.transform(runs, lambda run: F.try_element_at(table, run)), lambda w: w.isNotNull())
        scores = F.aggregate(found, zero, lambda total, row: F.zip_with(total, row, lambda a, b: a + b))
        return F.transform(scores, lambda s: F.exp(s / temperature))

    def judged(runs: Column, power: Column) -> Column:
        place = F.array_position(power, F.array_max(power)).cast("int")
        return F.struct(F.element_at(F.array(*map(F.lit, families)), place).alias("family"), F.round(
            F.array_max(power) / F.aggregate(power, F.lit(0.0), lambda a, b: a + b), 4).alias("probability"),
            runs.alias("runs"))

    def confirmed(guess: Column) -> Column:
        shares = F.transform(F.try_element_at(templates, guess["family"]), lambda pairs: F.size(
            F.array_intersect(guess["runs"], pairs)) / F.size(pairs))
        return F.struct(guess["family"].alias("family"), guess["probability"].alias("probability"),
                        F.round(F.coalesce(F.array_max(shares), F.lit(0.0)), 4).alias("shared"))

    def certain(found: Column) -> Column:
        return ((found["family"] != UNKNOWN) & (found["probability"] >= MIN_PROBABILITY)
                & (found["shared"] >= MIN_SHARED))

    found = (named.withColumn("words", F.transform("texts", _words_of))
             .withColumn("runs", F.transform("words", _runs_of))
             .withColumn("powers", F.transform("runs", powers))
             .withColumn("guesses", F.zip_with("runs", "powers", judged))
             .withColumn("found", F.transform("guesses", confirmed))
             .withColumn("best", F.when(certain(F.col("found")[0]), F.col("found")[0]).otherwise(F.col("found")[1])))
    return found.select("doc_id", "paragraph", F.when(certain(F.col("best")), F.col("best.family")).otherwise(
        UNKNOWN).alias("family"), "best.probability", "best.shared")


def _candidates(lines: Column) -> Column:
    """paragraph and texts for every line that names a licence: the line, and it with its neighbours.

    The line before belongs to it unless that names a licence itself.
    """

    def is_named(place: Column) -> Column:
        return F.coalesce(F.get(lines, place).rlike(_NAMED), F.lit(False))

    def candidate(place: Column) -> Column:
        before = F.when((place > 0) & ~is_named(place - 1), F.get(lines, place - 1)).otherwise("")
        around = F.concat_ws(" ", before, F.slice(lines, place + 1, F.lit(3)))
        return F.struct(place.alias("paragraph"), F.array(F.get(lines, place), around).alias("texts"))

    return F.transform(F.filter(F.sequence(F.lit(0), F.size(lines) - 1), is_named), candidate)


def _words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _runs_of(words: Column) -> Column:
    """The different pairs and triples of neighbouring words."""

    def following(count: int) -> Column:
        # Each word with those after it; the last ones have too few.
        return F.transform(words, lambda w, i: F.array_join(F.slice(words, i + 1, F.lit(count)), " "))

    return F.array_distinct(F.concat(following(2), following(3)))


def templates_of() -> dict[str, list[str]]:
    """Names and statements of every family."""
    return {family: [*NAMES.get(family, ()), *STATEMENTS.get(family, ())] for family in sorted({*NAMES, *STATEMENTS})}


def _plain_runs(words: list[str], sizes: tuple[int, ...] = (2, 3)) -> set[str]:
    return {" ".join(words[i:i + n]) for n in sizes for i in range(len(words) - n + 1)}


@lru_cache(maxsize=1)
def fitted() -> tuple[list[str], dict[str, list[float]], float]:
    """Families, weights per word run, and the temperature that calibrates probabilities.

    Every name is combined with every way to grant it. Variations drop a word or
    add neighbours from other text; a third of them is kept from training to
    choose the temperature.
    """
    rng = np.random.default_rng(_SEED)
    statements = {family: [*(f"{grant} {name}" for name in NAMES.get(family, ()) for grant in GRANTS),
                           *STATEMENTS.get(family, ()) * len(GRANTS)] for family in templates_of()}
    statements[UNKNOWN] = list(OTHER_TEXT) * 3
    families = list(statements)
    filler = re.findall(r"\w+", " ".join(OTHER_TEXT))
    examples, labels = [], []
    for label, family in enumerate(families):
        for statement in statements[family]:
            for variation in range(3):
                changed = statement.split()
                if variation == 1 and len(changed) > 5:
                    changed.pop(rng.integers(len(changed)))
                if variation == 2:
                    changed = [*rng.choice(filler, 3), *changed, *rng.choice(filler, 3)]
                examples.append(_plain_runs(changed))
                labels.append(label)
    runs = sorted({run for found in statements.values() for s in found for run in _plain_runs(s.split())})
    known = {run: i for i, run in enumerate(runs)}
    rows = np.zeros((len(examples), len(runs)), np.float32)
    for row, found in zip(rows, examples):
        row[[known[run] for run in found if run in known]] = 1
    truth = np.eye(len(families), dtype=np.float32)[labels]
    trained = rng.random(len(rows)) > 1 / 3
    weights = np.zeros((len(runs), len(families)), np.float32)
    for _ in range(300):
        miss = truth[trained] - _softmax(rows[trained] @ weights)
        weights += 6.0 * (rows[trained].T @ miss / trained.sum() - 1e-4 * weights)
    held = rows[~trained] @ weights
    temperatures = np.arange(0.25, 4.01, 0.25)
    losses = [-np.log(_softmax(held / t)[truth[~trained] == 1] + 1e-12).mean() for t in temperatures]
    return families, {run: [round(float(w), 3) for w in weights[i]] for run, i in known.items()}, float(
        temperatures[int(np.argmin(losses))])


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)
