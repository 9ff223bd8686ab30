"""Quality grades from an ordinal (cumulative-link) regression on rated documents.

The ratings are 0 for abusive, 1 for poor and 2 for sound text. One weight per
hashed text feature is shared by all grades; ordered thresholds cut the resulting score into grades. That yields an expected grade
for ranking and the probability of the top grade for selection.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.tables import numbered, pick, place, texts

GRADES = 3
SLOTS = 1 << 18
# The model is fitted on at most this many rated documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 12_000
# Weights are shrunk by one of these penalties: the one that predicts left-out training
# documents best, so that as many words count as the ratings can support.
PENALTIES = (1e-2, 3e-3, 1e-3, 3e-4, 1e-4)
FOLDS = 4
KEEP_PROBABILITY = 0.5
# Words in no more documents than this are rare enough to tell copies.
RARE_DOCUMENTS = 8
# Share of common features from which two documents are copies.
COPY_LIKENESS = 0.5
# Words whose slots a task keeps at hand.
REMEMBERED_WORDS = 200_000
HABIT_LEVELS = ("0.02", "0.1", "0.3", "0.6")
_WORD = re.compile(r"\S+")
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class GradeModel:
    """Feature weights and the thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2), ... per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -40, 40)))


def graded_documents(documents: DataFrame, model: GradeModel) -> DataFrame:
    """doc_id, expected_grade (0 to 2), top_probability and keep for every row.

    Null and empty texts have no features and get the grade of an unknown text.
    Repeated rows are graded alike; other columns are ignored.
    """

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([_score(str(t), model.weights) for t in batch.column(1)], float)
            tails = model.tails(scores)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tails.sum(axis=1)), pa.array(tails[:, -1]),
                 pa.array(tails[:, -1] >= KEEP_PROBABILITY)],
                names=["doc_id", "expected_grade", "top_probability", "keep"])

    source = texts(documents)
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        grade, f"doc_id {id_type}, expected_grade double, top_probability double, keep boolean")


def kept_documents(documents: DataFrame, model: GradeModel) -> DataFrame:
    """The documents that reach the top grade, with all their columns."""
    text = place(documents, "text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            scores = np.array([_score(t.as_py() or "", model.weights) for t in column], float)
            yield batch.filter(pa.array(model.tails(scores)[:, -1] >= KEEP_PROBABILITY))

    rows = numbered(documents)
    return rows.mapInArrow(keep, rows.schema).toDF(*documents.columns)


def fit_grades(documents: DataFrame, labels: DataFrame) -> GradeModel:
    """Fit on a bounded sample of the documents that ``labels`` (doc_id, quality, toxic) rates.

    Rows without both labels or without text are left out; near
    copies with equal ratings count once. Without any rated document every text gets the top grade.
    """
    rated = pick(labels, "doc_id", "quality", "toxic").where(
        "quality is not null and toxic is not null")
    chosen = (rated.orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "toxic")
              .limit(TRAINING_DOCUMENTS))
    rows = (pick(documents, "doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text",
                    F.when(F.col("toxic") > 0, 0).when(F.col("quality") > 0, 2).otherwise(1)
                    .alias("grade")))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    # Features, not texts, reach the driver.
    sample = rows.mapInArrow(_feature_rows, f"doc_id {id_type}, grade int, slots array<int>") \
        .orderBy("doc_id", "grade").toArrow()
    slots = sample.column("slots").combine_chunks()
    return train_grades(np.split(slots.values.to_numpy(), slots.offsets.to_numpy()[1:-1]),
                        sample.column("grade").to_numpy()) if len(slots) else train_grades([], None)


def without_copies(rows: list[np.ndarray], grades: np.ndarray) -> np.ndarray:
    """Positions of documents that are no near copies of an earlier one with the same grade.

    Copies would make their chance words look telling. Documents that agree on the
    lowest-ranked of their rare words, in one of a few rankings, are compared: copies share
    most of their features, while texts with only some rare words in common both count.
    """
    times = np.bincount(np.concatenate(rows), minlength=SLOTS)
    rare = times <= max(RARE_DOCUMENTS, 0.005 * len(rows))
    ranks = np.random.default_rng(1).permuted(np.tile(np.arange(SLOTS), (6, 1)), axis=1)
    seen: dict[tuple[int, int, int], int] = {}
    kept = []
    for place, (row, grade) in enumerate(zip(rows, grades.tolist())):
        own = row[rare[row]]
        marks = [(i, grade, int(rank[own].min())) for i, rank in enumerate(ranks)] if len(own) else []
        alike = {seen[mark] for mark in marks if mark in seen}
        if any(_likeness(row, rows[other]) >= COPY_LIKENESS for other in alike):
            continue
        kept.append(place)
        seen.update(dict.fromkeys(marks, place))
    return np.array(kept, np.int64)


def _likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Features of both documents against those of either."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = [features(str(t)) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2).cast(pa.int32()),
             pa.array(slots, pa.list_(pa.int32()))], names=["doc_id", "grade", "slots"])


def features(text: str) -> list[int]:
    """Hash slots of the text's distinct words and of its writing habits.

    Habits are shares of words that are repeated at once, upper case, bare
    signs or end in strings of signs, each as one slot per reached level.
    """
    words = _WORD.findall(text)
    if not words:
        return []
    habits = {
        "\trepeat": sum(map(eq, words, words[1:])),
        "\tupper": sum(len(w) > 2 for w in words if w.isupper()),
        "\tsigns": sum(not w[0].isalnum() for w in words),
        "\ttail": sum(len(w) > 2 and not w[-1].isalnum() for w in words if w[-1] == w[-2:-1]),
    }
    levels = {_slot(habit + level) for habit, count in habits.items()
              for level in HABIT_LEVELS if count >= float(level) * len(words)}
    return sorted(levels.union(map(_slot, set(_LETTERS.findall(text.lower())))))


@lru_cache(REMEMBERED_WORDS)
def _slot(feature: str) -> int:
    return zlib.crc32(feature.encode()) % SLOTS


def _score(text: str, weights: np.ndarray) -> float:
    return float(weights[features(text)].sum())


def train_grades(rows: list[np.ndarray], grades: np.ndarray) -> GradeModel:
    """Fit with the penalty that gives left-out documents the highest likelihood."""
    if not rows:
        return GradeModel(np.zeros(SLOTS), np.full(GRADES - 1, -3.0))
    # Without copies, no left-out document has a twin among those learned from.
    single = without_copies(rows, grades)
    rows, grades = [rows[i] for i in single], grades[single]
    fold = np.random.default_rng(2).permutation(len(rows)) % FOLDS
    losses = np.zeros(len(PENALTIES))
    for left_out in range(FOLDS if len(rows) >= FOLDS else 0):
        learned, judged = np.flatnonzero(fold != left_out), np.flatnonzero(fold == left_out)
        for i, penalty in enumerate(PENALTIES):
            model = penalised_grades([rows[j] for j in learned], grades[learned], penalty)
            scores = np.array([model.weights[rows[j]].sum() for j in judged])
            losses[i] -= np.log(_chances(model.tails(scores), grades[judged])[1]).sum()
    return penalised_grades(rows, grades, PENALTIES[int(losses.argmin())])


def penalised_grades(rows: list[np.ndarray], grades: np.ndarray, penalty: float,
                     rounds: int = 300, rate: float = 0.5) -> GradeModel:
    """Maximum likelihood less ``penalty`` times the sum of the weights' sizes.

    Gradient steps with per-weight step sizes. Weights are never positive: only signs of
    defects count, as common words would otherwise make up for them in long texts.
    """
    slots = np.concatenate(rows).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    below_average = np.bincount(slots, (grades - grades.mean())[owner], SLOTS) < 0
    keep = below_average[slots]
    used, column = np.unique(slots[keep], return_inverse=True)
    owner = owner[keep]
    share = np.bincount(grades, minlength=GRADES) / len(grades)
    above = np.clip(1 - np.cumsum(share)[:-1], 0.01, 0.99)
    model = GradeModel(np.zeros(SLOTS), -np.log(above / (1 - above)))
    balance = 1 / len(rows)
    local, seen = np.zeros(len(used)), np.zeros(len(used)) + 1e-8
    edge_seen = np.zeros(GRADES - 1) + 1e-8
    index = np.arange(len(rows))
    for _ in range(rounds):
        padded, chance = _chances(model.tails(np.bincount(owner, local[column], len(rows))), grades)
        slope = padded * (1 - padded)
        by_score = (slope[index, grades] - slope[index, grades + 1]) / chance * balance
        step = np.bincount(column, by_score[owner], len(used))
        seen += step ** 2
        local = np.minimum(local + rate * (step + penalty) / np.sqrt(seen), 0)
        edge_step = np.zeros(GRADES - 1)
        for edge in range(GRADES - 1):
            pull = slope[:, edge + 1] / chance * balance
            edge_step[edge] = pull[grades == edge].sum() - pull[grades == edge + 1].sum()
        edge_seen += edge_step ** 2
        model = GradeModel(model.weights, np.sort(
            model.thresholds + rate * edge_step / np.sqrt(edge_seen)))
    model.weights[used] = local
    return model


def _chances(tails: np.ndarray, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tails between 1 and 0, and each grade's chance: the difference of its neighbouring tails."""
    padded = np.c_[np.ones(len(tails)), tails, np.zeros(len(tails))]
    index = np.arange(len(tails))
    return padded, np.maximum(padded[index, grades] - padded[index, grades + 1], 1e-9)
