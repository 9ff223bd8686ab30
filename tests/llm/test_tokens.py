"""Token counts and packing against the tokenizer library."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np

from basketry.llm.byte_pairs import load, vocabulary_text
from basketry.llm.packing import best_fit, packed_sequences
from basketry.llm.token_counts import token_counts


def odd_texts(count=800):
    rng = random.Random(2)
    parts = ["<|endoftext|>", " ", "  ", "\n", "a", "the", "'s", "'S", "é", "中文", "1", "\t", "\x1c",
             "\xa0", "!!", "՘", "𐐀", "x" * 50, "　", "ab" * 90, "<|endof", "…", "₏1"]
    return [None, "", " ", "word " * 9000, "z" * 20_000] + [
        "".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(count)]


def library_ids(text):
    return load(vocabulary_text(None)).library.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library(make_documents, clashing):
    texts = odd_texts()
    rows = token_counts(clashing(make_documents(list(enumerate(texts))))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        assert row.n_tokens == len(library_ids(text)), text
        assert row.n_bytes == len((text or "").encode())
        assert row.over_limit == (row.n_tokens > 1024)


def test_pieces_rebuild_every_document(make_documents, clashing):
    texts = odd_texts(300)
    rows = packed_sequences(clashing(make_documents(list(enumerate(texts))))).collect()
    by_document, by_sequence = {}, {}
    for row in rows:
        by_document.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append(row)
    assert sorted(by_document) == list(range(len(texts)))
    for doc_id, pieces in by_document.items():
        ids, at = library_ids(texts[doc_id]) + [0], 0
        for number, row in enumerate(sorted(pieces, key=lambda r: r.piece)):
            part = np.array(ids[at:at + row.length], "<u4").tobytes()
            assert (row.piece, row.start, row.ids_crc32) == (number, at, crc32(part))
            assert row.length == 2048 or number == 0
            at += row.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for row in sorted(pieces, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 2048
    total = sum(row.length for row in rows)
    assert len(by_sequence) <= total / 2048 + 2


def test_best_fit_takes_the_tightest_room():
    rng = random.Random(4)
    lengths = sorted((rng.randint(1, 50) for _ in range(400)), reverse=True)
    sequences, offsets = best_fit(lengths, 50)
    rooms = {}
    for length, sequence, offset in zip(lengths, sequences, offsets):
        fitting = [room for room in rooms.values() if room >= length]
        room = rooms.get(sequence, 50)
        assert room == (min(fitting) if fitting else 50) and offset == 50 - room
        rooms[sequence] = room - length


def test_empty_table(make_documents):
    assert token_counts(make_documents([])).count() == 0
    assert packed_sequences(make_documents([])).count() == 0
