"""Benchmark items that occur inside training documents.

The benchmark is indexed by word; every passage of every document is a query.
BM25 scores are taken relative to the score an item gives itself, so one
threshold fits short and long items. Items are numbered by length and filed in
blocks; each word keeps its highest score per block. A block is opened only if
its words' highest scores together can reach the threshold (block-max WAND); only
items in open blocks are scored. A run of five words shows where an item
may stand. It is reported once most of its opening words (the question) and most of
its closing words (the answer) are found near that place, each in order, so that a
changed word in either costs no more than that word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketry.llm.tables import numbered, pick, place, texts

PASSAGE_WORDS = 128
RUN_WORDS = 5
# Share of the question's and of the answer's words that must stand there in order.
MIN_OVERLAP = 0.8
# Share of an item's own BM25 score that a passage must reach.
MIN_SCORE = 0.5
# Part of an item's words that counts as its answer.
ANSWER_SHARE = 0.25
BLOCK_ITEMS = 8
# Passages of one document that are scored together.
PASSAGES_AT_ONCE = 16
# Benchmark words indexed at a time; a larger benchmark takes several passes over the documents.
WORDS_PER_PASS = 2_000_000
_K1, _B = 1.2, 0.75
_WORD = re.compile(r"\w+")


@dataclass
class Statistics:
    """What scores depend on, over the whole benchmark: items, their words, and items per word."""

    items: int = 0
    words: int = 0
    longest: int = 1
    holders: Counter = field(default_factory=Counter)

    def add(self, words: list[str]) -> None:
        self.items += 1
        self.words += len(words)
        self.longest = max(self.longest, len(words))
        self.holders.update(set(words))

    def only(self, words: Iterable[str]) -> Statistics:
        """The same figures with just these words' holders."""
        return replace(self, holders=Counter({w: self.holders[w] for w in words}))


def statistics_of(items: Iterable[tuple[object, list[str]]]) -> Statistics:
    whole = Statistics()
    for _, words in items:
        whole.add(words)
    return whole


@dataclass
class ItemIndex:
    """Inverted index of some benchmark items. ``items`` holds (item_id, words).

    ``whole`` describes the benchmark that they are part of; without it they are all of it.
    """

    items: list[tuple[object, list[str]]]
    whole: Statistics | None = None

    def __post_init__(self) -> None:
        self.whole = (self.whole or statistics_of(self.items)).only(self.words)

    def __getstate__(self) -> dict:
        return {"items": self.items, "whole": self.whole}

    @cached_property
    def words(self) -> dict[str, int]:
        return {w: i for i, w in enumerate(dict.fromkeys(w for _, ws in self.items for w in ws))}

    @cached_property
    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, items, shares): a word's items, and its share of each item's own BM25 score.

        The entries of word w stand from starts[w] to starts[w + 1].
        """
        lengths = np.array([len(ws) for _, ws in self.items], float)
        entries = sorted((self.words[word], item, times) for item, (_, words) in
                         enumerate(self.items) for word, times in Counter(words).items())
        word, item, times = np.array(entries, np.int64).reshape(-1, 3).T
        holders = np.array([self.whole.holders[w] for w in self.words])
        rarity = np.log(1 + (self.whole.items - holders + 0.5) / (holders + 0.5))[word]
        score = rarity * times * (_K1 + 1) / (
            times + _K1 * (1 - _B + _B * lengths[item] * self.whole.items / self.whole.words))
        own = np.bincount(item, score, len(self.items))
        return np.r_[0, np.cumsum(np.bincount(word, minlength=len(self.words)))], item, score / own[item]

    @cached_property
    def block_bests(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, blocks, shares): the highest share a word gives any item of a block, like ``postings``.

        Blocks without the word have no entry.
        """
        starts, item, share = self.postings
        word = np.repeat(np.arange(len(self.words)), np.diff(starts))
        block = item // BLOCK_ITEMS
        # Entries are sorted by word and item, so those of a block are neighbours.
        first = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (block[1:] != block[:-1])])
        return (np.r_[0, np.cumsum(np.bincount(word[first], minlength=len(self.words)))], block[first],
                np.maximum.reduceat(share, first))

    @cached_property
    def word_bests(self) -> np.ndarray:
        """The highest share a word gives any item; the last one, for unknown words, is zero."""
        starts, _, share = self.postings
        return np.r_[np.maximum.reduceat(share, starts[:-1]), 0]

    @cached_property
    def runs(self) -> list[dict[tuple[str, ...], int]]:
        """Per item: its word runs and where each stands first."""
        return [{run: i for i, run in reversed(list(enumerate(_runs(words))))}
                for _, words in self.items]

    def search(self, passages: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(row, item, score) of every item whose score for a passage reaches MIN_SCORE.

        Each row holds the distinct word numbers of one passage, filled up with -1.
        """
        rows = np.flatnonzero(self.word_bests[passages].sum(axis=1) >= MIN_SCORE - 1e-4)
        blocks = -(-len(self.items) // BLOCK_ITEMS)
        for first in range(0, len(rows), PASSAGES_AT_ONCE):
            part = rows[first:first + PASSAGES_AT_ONCE]
            row, column = np.nonzero(passages[part] >= 0)
            word = passages[part[row], column]
            at, entry = _entries(self.block_bests[0], word)
            bounds = np.bincount(row[at] * blocks + self.block_bests[1][entry], self.block_bests[2][entry],
                                 len(part) * blocks)
            opened = bounds >= MIN_SCORE - 1e-4
            if opened.any():
                yield from self._scored(part, row, word, opened)

    def _scored(self, rows: np.ndarray, row: np.ndarray, word: np.ndarray,
                opened: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Scores of the items in opened blocks (one flag per passage and block)."""
        blocks = len(opened) // len(rows)
        useful = opened.reshape(-1, blocks).any(axis=1)[row]
        row, word = row[useful], word[useful]
        at, entry = _entries(self.postings[0], word)
        item = self.postings[1][entry]
        key = row[at] * blocks + item // BLOCK_ITEMS
        inside = opened[key]
        # One cell per item of each opened block, in the order of the blocks.
        number, places = np.cumsum(opened) - 1, np.flatnonzero(opened)
        cell = number[key[inside]] * BLOCK_ITEMS + item[inside] % BLOCK_ITEMS
        scores = np.bincount(cell, self.postings[2][entry[inside]], len(places) * BLOCK_ITEMS)
        for i in np.flatnonzero(scores >= MIN_SCORE).tolist():
            place, offset = int(places[i // BLOCK_ITEMS]), i % BLOCK_ITEMS
            yield int(rows[place // blocks]), place % blocks * BLOCK_ITEMS + offset, float(scores[i])


def _entries(starts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every entry of the words, and the position in ``words`` that it belongs to."""
    sizes = starts[words + 1] - starts[words]
    at = np.repeat(np.arange(len(words)), sizes)
    return at, np.arange(sizes.sum()) + np.repeat(starts[words] - np.cumsum(sizes) + sizes, sizes)


def _runs(words: list[str], width: int = RUN_WORDS) -> list[tuple[str, ...]]:
    """Every run of ``width`` words; shorter texts are one run."""
    width = min(width, len(words))
    return [tuple(words[i:i + width]) for i in range(len(words) - width + 1)]


def _question_and_answer(words: list[str]) -> tuple[list[str], list[str]]:
    answer = min(len(words), max(RUN_WORDS, round(ANSWER_SHARE * len(words))))
    return words[:len(words) - answer] or words, words[-answer:]


def item_words(text: str | None) -> list[str]:
    """Lower-cased words; punctuation, spacing and line breaks don't matter."""
    return _WORD.findall((text or "").lower())


def contaminated(documents: DataFrame, benchmark: DataFrame,
                 words_per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """doc_id, item_id, score, question_overlap, answer_overlap per item found in a document.

    score is the best passage's BM25 score relative to the item's own; the overlaps
    are the shares of the question's and the answer's words found in order. Items
    without words and null or empty texts match nothing. Repeated rows of either
    table give repeated results; other columns are ignored. An empty benchmark
    or document table gives no rows.
    """
    source = texts(documents)
    types = {f"{n} {d.schema[n].dataType.simpleString()}"
             for n, d in (("doc_id", source), ("item_id", pick(benchmark, "item_id")))}
    schema = ", ".join([*sorted(types), "score double, question_overlap double, answer_overlap double"])
    found = None
    for index in _indexes(benchmark, words_per_pass):
        part = source.mapInArrow(_searcher(index), schema)
        found = part if found is None else found.unionByName(part)
    return documents.sparkSession.createDataFrame([], schema) if found is None else found


def clean_documents(documents: DataFrame, benchmark: DataFrame,
                    words_per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """The documents in which no benchmark item was found, with all their columns."""
    rows, text = numbered(documents), place(documents, "text")
    for index in _indexes(benchmark, words_per_pass):
        rows = rows.mapInArrow(_filter(index, text), rows.schema)
    return rows.toDF(*documents.columns)


def _indexes(benchmark: DataFrame, words_per_pass: int) -> Iterator[ItemIndex]:
    """The benchmark's items in passes of bounded size, streamed from the table.

    Scores rest on the whole benchmark, so they are the same for any size of pass.
    """
    def stream() -> Iterator[tuple[object, list[str]]]:
        for row in pick(benchmark, "item_id", "text").toLocalIterator():
            words = item_words(row["text"])
            if words:
                yield row["item_id"], words

    whole = statistics_of(stream())
    items, held = [], 0
    for item in stream():
        items.append(item)
        held += len(item[1])
        if held >= words_per_pass:
            yield _by_length(items, whole)
            items, held = [], 0
    if items:
        yield _by_length(items, whole)


def _by_length(items: list[tuple[object, list[str]]], whole: Statistics) -> ItemIndex:
    """Neighbouring items are similar in length, so a block's highest scores stay tight."""
    return ItemIndex(sorted(items, key=lambda item: (len(item[1]), item[1])), whole)


def matches(text: str, index: ItemIndex) -> Iterator[tuple[int, float, float, float]]:
    """(item, score, question overlap, answer overlap) of every item inside the text.

    Passages overlap by half, and by more for items longer than half a passage,
    so an item always lies inside one passage.
    """
    words = item_words(text)
    numbers = np.fromiter(map(index.words.get, words, repeat(-1)), np.int64, len(words))
    size = max(PASSAGE_WORDS, 2 * index.whole.longest)
    seen: dict[int, tuple[float, float, float]] = {}
    for row, item, score in index.search(_passages(numbers, size)):
        start = row * (size // 2)
        passage = words[start:start + size]
        overlaps = _overlaps(index.items[item][1], index.runs[item], passage)
        if min(overlaps) >= MIN_OVERLAP:
            seen[item] = max(seen.get(item, (0.0, 0.0, 0.0)), (score, *overlaps))
    for item, found in seen.items():
        yield (item, *found)


def _passages(numbers: np.ndarray, size: int) -> np.ndarray:
    """One row per passage: its distinct word numbers, filled up with -1."""
    starts = np.arange(0, max(1, len(numbers) - size // 2), size // 2)
    padded = np.full(starts[-1] + size, -1)
    padded[:len(numbers)] = numbers[:len(padded)]
    passages = np.sort(np.lib.stride_tricks.sliding_window_view(padded, size)[starts], axis=1)
    passages[:, 1:][passages[:, 1:] == passages[:, :-1]] = -1
    return passages


def _overlaps(item: list[str], runs: dict[tuple[str, ...], int],
              passage: list[str]) -> tuple[float, float]:
    """Shares of the question's and of the answer's words that stand in order at one place.

    Each run of the item in the passage tells where the item would begin; there is room for
    added words around it, so begins close to one another are compared once.
    """
    begins = sorted({i - runs[run] for i, run in enumerate(_runs(passage, len(next(iter(runs)))))
                     if run in runs})
    room = max(2, len(item) // 5)
    parts, best, last = _question_and_answer(item), (0.0, 0.0), None
    for begin in begins:
        if last is not None and begin - last <= room // 2:
            continue
        last = begin
        near = passage[max(0, begin - room):begin + len(item) + room]
        best = max(best, tuple(_in_order(part, near) for part in parts), key=min)
    return best


def _in_order(words: list[str], text: list[str]) -> float:
    """Length of the longest common subsequence against the number of words.

    One bit per word; a bit turns to 0 where the subsequence grows.
    """
    places: dict[str, int] = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(words)) - 1
    row = full
    for word in text:
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return 1 - row.bit_count() / len(words)


def _searcher(index: ItemIndex):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids = pa.array([item_id for item_id, _ in index.items])
        for batch in batches:
            found = [(row, *match) for row, text in enumerate(batch.column(1))
                     for match in matches(str(text), index)]
            rows, items, *scores = zip(*found) if found else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 item_ids.take(pa.array(items, pa.int64())),
                 *[pa.array(s, pa.float64()) for s in scores]],
                names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
    return search


def _filter(index: ItemIndex, text: str):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            clean = [next(matches(t.as_py() or "", index), None) is None for t in column]
            yield batch.filter(pa.array(clean, pa.bool_()))
    return keep
