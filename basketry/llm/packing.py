"""Packing tokenized documents into fixed-length training sequences.

Documents are tokenized where they lie; only piece lengths and checksums move.
Pieces are dealt into groups of a few thousand documents by a hash of their
content, and each group is packed by best-fit decreasing: longest piece first,
each into the open sequence with the least room that still takes it. Room is at
most one sequence length, so open sequences are filed by room left, and a
segment tree over the rooms finds the tightest one in logarithmic time. A group
leaves at most about one sequence part-filled, whatever the size of the table.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.byte_pairs import BytePairs, load, spaced_words, vocabulary_text
from basketry.llm.tables import texts

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
DOCUMENTS_PER_GROUP = 4096
REMEMBERED_WORDS = 500_000
LONGEST_REMEMBERED = 64


def packed_sequences(documents: DataFrame, vocabulary: str | None = None,
                     capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: where it starts and which sequence holds it.

    doc_id, piece (from 0), start (tokens of the document before it), length,
    ids_crc32 (of the piece's little-endian 32-bit ids), sequence_id, offset
    (place in the sequence, without gaps from 0). A document is its token ids
    and END_OF_DOCUMENT, so a null or empty text is one token. Only documents
    longer than ``capacity`` are cut, into full pieces after a shorter first one.
    Each row of the input is packed, repeated rows too; an empty table gives no
    rows. The columns other than doc_id and text play no part.
    """
    groups = max(1, math.ceil(documents.count() / DOCUMENTS_PER_GROUP))
    pieces = document_pieces(documents, vocabulary, capacity)
    dealt = pieces.withColumn(
        "pack_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="pack_group").sort_values(
            ["length", "doc_id", "piece"], ascending=[False, True, True])
        sequence, offset = best_fit(rows["length"].tolist(), capacity)
        return rows.assign(sequence_id=np.array(sequence, np.int64) + (int(key[0]) << 32),
                           offset=np.array(offset, np.int64))

    return dealt.repartition(groups, "pack_group").groupBy("pack_group").applyInPandas(
        pack, f"{schema}, sequence_id bigint, offset bigint")


def document_pieces(documents: DataFrame, vocabulary: str | None = None,
                    capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 of every document's pieces."""
    content = vocabulary_text(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(content)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column(1)):
                ids = encoder.text(str(text)) + end
                size = len(ids) // 4
                first = (size - 1) % capacity + 1
                starts = [0, *range(first, size, capacity)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], size])):
                    rows.append(row)
                    pieces.append((piece, start, stop - start, crc32(ids[4 * start:4 * stop])))
            columns = zip(*pieces) if pieces else ((), (), (), ())
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 *[pa.array(c, t) for c, t in zip(columns, types)]],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    source = texts(documents)
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        cut, f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint")


class WordEncoder(dict):
    """Ids, as bytes, of each word that follows a space."""

    def __init__(self, pairs: BytePairs) -> None:
        super().__init__()
        self.pairs = pairs
        self.quick = pairs.quick_encoding()

    def __missing__(self, word: str) -> bytes:
        if self.quick and self.pairs.is_settled(word):
            ids = array("I", self.quick.encode_ordinary(" " + word)).tobytes()
        else:
            ids = self.encode(" " + word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        found = self.pairs.library.encode(text, add_special_tokens=False).ids
        return np.array(found, "<u4").tobytes()

    def text(self, text: str) -> bytes:
        words = None if self.pairs.spaced_names else spaced_words(text)
        if not words:
            return self.encode(text)
        return self.encode(words[0]) + b"".join(map(self.__getitem__, words[1:]))


@lru_cache(maxsize=2)
def word_encoder(content: str) -> WordEncoder:
    return WordEncoder(load(content))


class TightestRoom:
    """A segment tree over the rooms 0..capacity that tells which of them are in use."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.used = [0] * (2 * self.leaves)

    def change(self, room: int, by: int) -> None:
        """Count an open sequence with this room in (+1) or out (-1)."""
        node = room + self.leaves
        while node:
            self.used[node] += by
            node >>= 1

    def at_least(self, room: int) -> int | None:
        """The smallest room in use that is not below ``room``."""
        node = room + self.leaves
        if not self.used[node]:
            # Up to the first ancestor with open sequences to the right, then down to the leftmost.
            while node > 1 and (node & 1 or not self.used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each piece, taken in the given (falling) order."""
    rooms = TightestRoom(capacity)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequences, offsets, opened = [], [], 0
    for length in lengths:
        room = rooms.at_least(length)
        if room is None:
            room, sequence = capacity, opened
            opened += 1
        else:
            sequence = waiting[room].pop()
            rooms.change(room, -1)
        sequences.append(sequence)
        offsets.append(capacity - room)
        if room > length:
            waiting[room - length].append(sequence)
            rooms.change(room - length, 1)
    return sequences, offsets
