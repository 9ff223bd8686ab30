"""Long passages that occur in more than one document, by a sparse suffix array.

A suffix (the text from one word on) is kept only where the words themselves
select it: at the smallest hash in each window of places. Two copies of a long
passage therefore keep the same suffixes, wherever the passage stands. The kept
suffixes of all documents are sorted twice, by the words that follow and by the
words that precede; neighbours are compared, and a match is extended to the left
and to the right. Two documents that share a common ending and also the words
before it are neighbours in the second order, however many others have that ending.
Sorting needs no groups, so a passage shared by a third of all documents is spread
over tasks like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.tables import stored, texts

MIN_WORDS = 50
# Words that select a suffix's place.
ANCHOR_WORDS = 5
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
# Each suffix stands once in either order: with leftward false, near holds the words after
# the head and far those before it; with leftward true it is the other way round.
_ORDER = ("leftward", "head", "near", "far", "doc_id", "place")


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, start_word, n_words and other_doc_id of every passage found elsewhere.

    A passage is a stretch of at least ``min_words`` white-space separated words
    that another document repeats word for word; overlapping stretches are
    joined, and other_doc_id is one document that shares the first of them.
    Repeats inside one document, or between rows with the same doc_id, don't
    count. Null, empty and shorter texts have none; rows without doc_id are left
    out. The words around the sorted part are compared by one byte each, so one
    end in 255 may be placed a word too far.
    """
    suffixes = kept_suffixes(documents, min_words)
    id_type = suffixes.schema["doc_id"].dataType.simpleString()
    span = f"doc_id {id_type}, start_word int, end_word int, other_doc_id {id_type}"
    edge = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in suffixes.schema.fields)
    schema = f"{span}, edge struct<{edge}>"
    compare = _comparer(min_words, suffixes.schema["doc_id"].dataType)
    compared = stored(suffixes.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
                      .mapInArrow(compare, schema), "suffix-matches")
    # The first and last suffix of each task also have a neighbour in the next task.
    edges = compared.where("edge is not null").select("edge.*").coalesce(1) \
        .sortWithinPartitions(*_ORDER).mapInArrow(compare, schema)
    return _joined(compared.unionByName(edges).where("edge is null").drop("edge"))


def _joined(spans: DataFrame) -> DataFrame:
    """Overlapping or touching spans of a document become one."""
    in_order = Window.partitionBy("doc_id").orderBy("start_word", "end_word", "other_doc_id")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    marked = spans.distinct().withColumn(
        "new", F.coalesce(F.col("start_word") > F.max("end_word").over(before), F.lit(True)))
    numbered = marked.withColumn("passage", F.sum(F.col("new").cast("int")).over(in_order))
    return numbered.groupBy("doc_id", "passage").agg(
        F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"),
        F.min_by("other_doc_id", F.struct("start_word", "end_word", "other_doc_id"))
        .alias("other_doc_id")).select(
            "doc_id", "start_word", (F.col("end_word") - F.col("start_word")).alias("n_words"),
            "other_doc_id")


def kept_suffixes(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """leftward, head (hash of the suffix's first words), near, far (see ``_chained``), doc_id, place.

    The head is half of ``min_words``. The widest window that still leaves a
    suffix with a whole head inside every passage decides how many are kept:
    about one in a quarter of ``min_words``.
    """
    head = min_words // 2

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_document_suffixes(str(t), head, min_words - head + 1) for t in batch.column(1)]
            rows = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
            heads, after, before, place = (np.concatenate(x) for x in zip(*parts)) if parts \
                else (np.zeros(0, np.int64), *[np.zeros((0, head), np.uint8)] * 2, np.zeros(0, np.int32))
            after, before, ids = _as_binary(after), _as_binary(before), batch.column(0).take(pa.array(rows))
            for leftward, near, far in ((False, after, before), (True, before, after)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(heads), leftward)), pa.array(heads), near, far, ids,
                     pa.array(place)], names=list(_ORDER))

    source = texts(documents).where("doc_id is not null")
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        select, f"leftward boolean, head bigint, near binary, far binary, doc_id {id_type}, place int")


def _as_binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1]
    return pa.Array.from_buffers(pa.binary(width), len(rows), [
        None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _document_suffixes(text: str, head: int, window: int) -> tuple[np.ndarray, ...]:
    words = text.split()
    reach = window - 1
    if len(words) < head + reach:
        none = np.zeros((0, reach), np.uint8)
        return np.zeros(0, np.int64), none, none, np.zeros(0, np.int32)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(w) for w in words), np.uint64, len(words))
    anchors = _run_hashes(hashes, ANCHOR_WORDS)
    anchors ^= anchors >> np.uint64(29)
    anchors *= np.uint64(0xBF58476D1CE4E5B9)
    windows = np.lib.stride_tricks.sliding_window_view(anchors, min(window, len(anchors)))
    place = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    place = place[place + head <= len(words)]
    padded = np.zeros(len(words) + 2 * reach, np.uint64)
    padded[reach:reach + len(words)] = hashes | np.uint64(1)
    steps = np.arange(reach)
    after = _chained(padded[(place + head + reach)[:, None] + steps])
    before = _chained(padded[(place + reach - 1)[:, None] - steps])
    heads = _run_hashes(hashes, head)[place].view(np.int64)
    return heads, after, before, place.astype(np.int32)


def _chained(words: np.ndarray) -> np.ndarray:
    """A byte per word that depends on all words so far, and 0 from the end of the text on.

    After a difference the bytes stay different, so a chance agreement adds a word at most.
    """
    sums = np.cumsum(words * np.multiply.accumulate(
        np.full(words.shape[1], _FACTOR, np.uint64)), axis=1, dtype=np.uint64)
    sums ^= sums >> np.uint64(32)
    sums *= np.uint64(0xBF58476D1CE4E5B9)
    marks = (sums >> np.uint64(40)) % np.uint64(255) + np.uint64(1)
    return np.where(words == 0, 0, marks).astype(np.uint8)


def _run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, from running sums of weighted word hashes."""
    count = len(hashes)
    power = np.full(count, _FACTOR, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    back = np.full(count, _INVERSE, np.uint64)
    back[0] = 1
    back = np.multiply.accumulate(back)
    sums = np.r_[np.uint64(0), np.add.accumulate(hashes * power)]
    return (sums[size:] - sums[:-size]) * back[:count - size + 1]


def _comparer(min_words: int, id_type):
    """Compare sorted suffixes with their neighbours from other documents."""
    head = min_words // 2

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first, last, schema = None, True, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            schema = batch.schema
            table = batch if held is None else pa.concat_batches([held, batch])
            yield _matches(table, head, min_words)
            if first:
                yield _edge(table.slice(0, 1))
                first = False
            # The last document's rows, and the one before them, still await neighbours.
            ids = table.column("doc_id").to_numpy(zero_copy_only=False)
            changes = np.flatnonzero(ids[1:] != ids[:-1])
            held = table.slice(int(changes[-1]) if len(changes) else 0)
            last = table.slice(table.num_rows - 1)
        if schema is not None:
            yield _edge(last)

    return compare


def _edge(row: pa.RecordBatch) -> pa.RecordBatch:
    id_type = row.schema.field("doc_id").type
    empty = [pa.nulls(1, t) for t in (id_type, pa.int32(), pa.int32(), id_type)]
    struct = pa.StructArray.from_arrays(row.columns, names=row.schema.names)
    return pa.RecordBatch.from_arrays(
        [*empty, struct], names=["doc_id", "start_word", "end_word", "other_doc_id", "edge"])


def _matches(table: pa.RecordBatch, head: int, min_words: int) -> pa.RecordBatch:
    """Spans of the rows that share ``min_words`` words with a neighbour of another document."""
    heads = table.column("head").to_numpy()
    leftward = table.column("leftward").to_numpy(zero_copy_only=False)
    count = len(heads)
    near, far = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint8)
                 .reshape(count, -1) for c in ("near", "far"))
    ids = table.column("doc_id")
    owner = ids.dictionary_encode().indices.to_numpy()
    place = table.column("place").to_numpy()
    changed = np.r_[True, owner[1:] != owner[:-1]]
    change, block = np.flatnonzero(changed), np.cumsum(changed) - 1
    ends = np.r_[change[1:], count]
    found = []
    for other in (change[block] - 1, ends[block]):
        a = np.flatnonzero((other >= 0) & (other < count))
        b = other[a]
        same = (heads[a] == heads[b]) & (leftward[a] == leftward[b])
        a, b = a[same], b[same]
        close, distant = _shared(near[a], near[b]), _shared(far[a], far[b])
        left, right = np.where(leftward[a], close, distant), np.where(leftward[a], distant, close)
        enough = left + head + right >= min_words
        found.append((a[enough], b[enough], (place[a] - left)[enough],
                      (place[a] + head + right)[enough]))
    a, b, start, end = (np.concatenate(x) for x in zip(*found))
    struct = pa.struct(list(table.schema))
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(a)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
         ids.take(pa.array(b)), pa.nulls(len(a), struct)],
        names=["doc_id", "start_word", "end_word", "other_doc_id", "edge"])


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading bytes two rows share before they differ or a text ends."""
    same = (a == b) & (a != 0)
    return np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))
