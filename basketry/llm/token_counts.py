"""Token counts of whole texts under a byte-level BPE vocabulary.

Only the number of tokens is needed, so no identifiers are built: a word starts
as one symbol per byte and every merge removes one. The symbols form a linked
list; a heap yields the adjacent pair with the lowest rank (leftmost on ties)
until no pair can be merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

from basketry.llm.byte_pairs import (NO_SYMBOL, PAIR_BITS, BytePairs, load, spaced_words,
                                       vocabulary_text)
from basketry.llm.tables import texts

TOKEN_LIMIT = 1024
# Remembered words per worker; a full table is emptied, which costs only time.
REMEMBERED_WORDS = 500_000
LONGEST_REMEMBERED = 64
# A heap entry is one integer: the pair's rank above its place in the word.
PLACE_BITS = 40
PLACE_MASK = (1 << PLACE_BITS) - 1


def token_counts(documents: DataFrame, vocabulary: str | None = None,
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > limit), one row per row.

    Counts equal those of the tokenizer library without begin, end or other
    added special tokens; a special string inside a text is one token. Null and
    empty texts have 0 bytes and 0 tokens. Repeated rows are counted each time,
    other columns are ignored. Nothing is shuffled and no text is cut.
    """
    content = vocabulary_text(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = word_counter(content)
        for batch in batches:
            found = [str(t) for t in batch.column(1)]
            tokens = [counter.text(t) for t in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.encode("utf-8")) for t in found], pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    source = texts(documents)
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        count, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean")


class Remembered(dict):
    """Results of ``count`` by word, worked out when first asked for."""

    def __init__(self, count: Callable[[str], int]) -> None:
        super().__init__()
        self.count = count

    def __missing__(self, word: str) -> int:
        count = self.count(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count


class WordCounter:
    """Counts texts word by word; words seen before, with or without punctuation, are looked up."""

    def __init__(self, pairs: BytePairs) -> None:
        self.pairs = pairs
        self.spaced = Remembered(lambda word: self.piece(" " + word))
        self.merged = Remembered(lambda word: merged_length(
            pairs.symbols(word), pairs.ranks, pairs.made))

    def text(self, text: str) -> int:
        words = None if self.pairs.spaced_names else spaced_words(text)
        if not words:
            return self.piece(text)
        return self.piece(words[0]) + sum(map(self.spaced.__getitem__, words[1:]))

    def piece(self, text: str) -> int:
        """Any stretch of text: added tokens count 1, the rest is split and merged."""
        added = self.pairs.added
        if not added or not added.search(text):
            return self.plain(text)
        return sum(map(self.plain, added.split(text))) + len(added.findall(text))

    def plain(self, text: str) -> int:
        return sum(map(self.merged.__getitem__, self.pairs.words(text)))


@lru_cache(maxsize=2)
def word_counter(content: str) -> WordCounter:
    return WordCounter(load(content))


def merged_length(symbols: list[int], ranks: dict[int, int], made: list[int]) -> int:
    """Symbols left after merging the lowest-ranked adjacent pairs for as long as any has a rank.

    ``ranks`` maps a pair (see ``byte_pairs.PAIR_BITS``) to its rank, ``made`` a
    rank to the merged symbol. Position ``size`` is a stopper no pair contains.
    """
    size = len(symbols)
    parts = [*symbols, NO_SYMBOL]
    following = [*range(1, size + 1), size]
    preceding = [size, *range(size)]
    rank_of = ranks.get
    heap = []
    for i in range(size - 1):
        rank = rank_of(parts[i] << PAIR_BITS | parts[i + 1])
        if rank is not None:
            heap.append(rank << PLACE_BITS | i)
    heapify(heap)
    merges = 0
    while heap:
        entry = heappop(heap)
        left, rank = entry & PLACE_MASK, entry >> PLACE_BITS
        right = following[left]
        # An entry is stale once either side has been merged into something else.
        if rank_of(parts[left] << PAIR_BITS | parts[right]) != rank:
            continue
        merges += 1
        parts[left] = symbol = made[rank]
        parts[right] = NO_SYMBOL
        following[left] = after = following[right]
        preceding[after] = left
        rank = rank_of(symbol << PAIR_BITS | parts[after])
        if rank is not None:
            heappush(heap, rank << PLACE_BITS | left)
        before = preceding[left]
        rank = rank_of(parts[before] << PAIR_BITS | symbol)
        if rank is not None:
            heappush(heap, rank << PLACE_BITS | before)
    return size - merges
