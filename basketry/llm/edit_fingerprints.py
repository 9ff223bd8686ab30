"""Fingerprints whose agreement follows the edit distance of whole texts.

A walk reads a text character by character. A shared random function of the
character and the step number decides how many steps it stays, so the text is
stretched over steps; after an insertion or deletion two walks soon fall back
into step, and edit distance becomes Hamming distance between the stretched
texts. The fingerprint samples the stretched text at shared random steps, spread
over its whole length, in bands of four samples.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.tables import pick

BANDS = 32
BAND_SAMPLES = 4
# Share of samples in which unrelated texts agree, since some characters are common.
CHANCE = 1 / 16
_PERIOD = 1 << 14
_CLASSES = 61
_SEED = 7
# Texts are laid out in blocks of this many characters and walked side by side.
_BLOCK = 64
# Fewer texts than this are walked one by one.
_NARROW = 24
# Characters held at once; a single longer text is still walked whole.
_HELD = 1 << 21


@lru_cache(maxsize=1)
def _steps() -> tuple[np.ndarray, bytes, list[np.ndarray]]:
    """Steps that a class of characters stays, by step number; the same as bytes; steps sampled.

    A sample lies at the step with the smallest random rank of all steps in the
    text. Only the record-breaking steps matter, so texts of similar length are
    sampled at the same steps and every part of a text is as likely to be seen.
    """
    rng = np.random.default_rng(_SEED)
    leave = rng.random((_CLASSES, 2 * _PERIOD)) < 0.5
    leave[:, _PERIOD:] = leave[:, :_PERIOD]
    numbers = np.arange(2 * _PERIOD)
    left = np.minimum.accumulate(np.where(leave, numbers, 2 * _PERIOD)[:, ::-1], axis=1)[:, ::-1]
    stay = (left - numbers + 1)[:, :_PERIOD].astype(np.uint8).ravel()
    records = []
    for _ in range(BANDS * BAND_SAMPLES):
        step, rank, found = 0, rng.random(), [0]
        while step < 1 << 40:
            step += int(rng.geometric(max(rank, 1e-13)))
            rank *= rng.random()
            found.append(step)
        records.append(np.array(found))
    return stay, stay.tobytes(), records


class Walks:
    """Walks over several texts, longest first; each starts at its own step."""

    def __init__(self, texts: list[str], starts: np.ndarray) -> None:
        self.sizes = np.array([len(t) for t in texts])
        self.starts = starts
        blocks = self.sizes // _BLOCK + 1
        padded = "".join([t.ljust(n * _BLOCK, "\0") for t, n in zip(texts, blocks.tolist())])
        self.codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        self.first = np.cumsum(blocks) - blocks
        self.ends = self._walk(blocks)
        # One rising sequence over all texts, so that one search serves all.
        last = self.ends[self.first + blocks - 1, -1] + 1
        self.offsets = np.cumsum(last) - last
        self.ends += np.repeat(self.offsets, blocks)[:, None]

    def _walk(self, blocks: np.ndarray) -> np.ndarray:
        """The step at which every character is left, in blocks."""
        stay, stay_bytes, _ = _steps()
        classes = (self.codes % _CLASSES * _PERIOD).astype(np.int64).reshape(-1, _BLOCK)
        ends = np.empty(classes.shape, np.int64)
        at = self.starts.astype(np.int64)
        for k in range(int(blocks[0])):
            going = int(np.searchsorted(-blocks, -k))
            if going < _NARROW:
                for text in range(going):
                    step = int(at[text])
                    for row in range(self.first[text] + k, self.first[text] + blocks[text]):
                        ends[row] = [step := step + stay_bytes[c + (step & _PERIOD - 1)]
                                     for c in classes[row].tolist()]
                break
            rows = self.first[:going] + k
            here, left, now = classes[rows].T.copy(), np.empty((_BLOCK, going), np.int64), at[:going]
            for i in range(_BLOCK):
                now = now + stay.take(here[i] + (now & _PERIOD - 1))
                left[i] = now
            at[:going], ends[rows] = now, left.T
        return ends

    def after(self, characters: np.ndarray) -> np.ndarray:
        """The step reached in every text after so many of its characters."""
        place = self.first * _BLOCK + np.maximum(characters, 1) - 1
        return np.where(characters > 0, self.ends.ravel()[place] - self.offsets, self.starts)

    def read(self, steps: np.ndarray) -> np.ndarray:
        """The characters that the texts (rows) show at these steps."""
        places = np.searchsorted(self.ends.ravel(), (steps + self.offsets[:, None]).ravel(), side="right")
        return self.codes[np.minimum(places, len(self.codes) - 1)].reshape(steps.shape)


def _sampled(lengths: np.ndarray) -> np.ndarray:
    """The sampled steps of texts that take so many steps: a row per text."""
    return np.stack([r[np.searchsorted(r, np.maximum(lengths, 1)) - 1] for r in _steps()[2]], axis=1)


def _marks(codes: np.ndarray) -> list[str]:
    signs = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(56)
    return [row.tobytes().hex() for row in signs.astype(np.uint8)]


def _common_start(a: str, b: str) -> int:
    """Characters that both texts start with."""
    if a == b:
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _group_fingerprints(texts: list[str], others: list[list[str]]) -> list[list[str]]:
    """Fingerprints of texts, longest first, and of their other versions."""
    walks = Walks(texts, np.zeros(len(texts), np.int64))
    found = [_marks(walks.read(_sampled(walks.after(walks.sizes))))]
    for versions in others:
        shared = np.array([_common_start(a, b) for a, b in zip(texts, versions)])
        rests = [t[n:] for t, n in zip(versions, shared.tolist())]
        order = np.argsort([-len(r) for r in rests], kind="stable")
        left = walks.after(shared)
        more = Walks([rests[i] for i in order], left[order])
        steps = _sampled(more.after(more.sizes)[np.argsort(order)])
        new = np.empty(steps.shape, np.uint32)
        new[order] = more.read(np.maximum(steps[order], left[order, None]))
        found.append(_marks(np.where(steps < left[:, None], walks.read(steps), new)))
    return found


def fingerprints(texts: list[str], *others: list[str]) -> list[list[str]]:
    """Two hexadecimal digits per sample for every text; equal texts have equal fingerprints.

    ``others`` hold other versions of the same texts: what a version shares with
    the start of its text is walked once.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    found = [[""] * len(texts) for _ in range(1 + len(others))]
    group, held = [], 0
    for n, i in enumerate(order):
        group.append(i)
        held += len(texts[i]) + _BLOCK
        if held > _HELD or n == len(order) - 1:
            marks = _group_fingerprints([texts[j] for j in group], [[o[j] for j in group] for o in others])
            for column, of_group in zip(found, marks):
                for j, mark in zip(group, of_group):
                    column[j] = mark
            group, held = [], 0
    return found


def fingerprinted(rows: DataFrame, *text_columns: str) -> DataFrame:
    """The rows with each named text column replaced by its fingerprint.

    A null text reads as empty. Repeated rows and other columns pass through.
    Texts are read whole, however long. Columns after the first cost less where
    they start like it.
    """
    kept = [c for c in rows.columns if c not in text_columns]
    source = pick(rows, *kept, *text_columns)
    types = [f"`{c}` {source.schema[c].dataType.simpleString()}" for c in kept]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [[t or "" for t in batch.column(i).to_pylist()] for i in range(len(kept), batch.num_columns)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], *[pa.array(m, pa.string()) for m in fingerprints(*texts)]],
                names=[*kept, *text_columns])

    return source.mapInArrow(mark, ", ".join([*types, *[f"`{c}` string" for c in text_columns]]))


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: zero unless a whole band agrees, then the verified share of equal samples.

    The share is corrected for agreement by chance, and is null if either
    fingerprint is.
    """
    width = 2 * BAND_SAMPLES
    same_band = F.exists(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.substr(
        a, i * width + 1, F.lit(width)) == F.substr(b, i * width + 1, F.lit(width)))
    samples = BANDS * BAND_SAMPLES
    equal = F.size(F.filter(F.sequence(F.lit(0), F.lit(samples - 1)), lambda i: F.substr(
        a, i * 2 + 1, F.lit(2)) == F.substr(b, i * 2 + 1, F.lit(2))))
    share = F.greatest(F.lit(0.0), (equal / samples - CHANCE) / (1 - CHANCE))
    return F.when(a.isNull() | b.isNull(), None).when(a == b, 1.0).when(same_band, share).otherwise(0.0)
