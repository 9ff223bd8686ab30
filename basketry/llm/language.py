"""Language of documents from a linear-chain conditional random field over words.

Each word has evidence for every language from its affixes, letter trigrams and
itself; learned transitions say how readily the language changes between words.
Forward-backward gives each word's probabilities in the light of all the others,
so text that switches language is labelled word by word. A document's language
is the one most of its words are expected to be in.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.tables import pick

UNKNOWN = "und"
HELD_OUT = 2
# The model is fitted on at most this many documents of each language, chosen by a hash
# of their id, and on this many pieces of each, spread over the whole text.
TRAINING_DOCUMENTS = 750
# Parts in which the documents of one language are ranked before they meet.
RANKED_PARTS = 256
PIECES = 4
PIECE_WORDS = 15
SLOTS = 1 << 17
REMEMBERED_WORDS = 400_000
_BLOCK = 32
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """Lower-cased runs of letters; digits, signs and numerals such as \u00bd or \u2167 are none."""
    found = _WORD.findall(text.lower())
    if all(map(str.isalpha, found)):
        return found
    return [part for word in found for part in "".join(c if c.isalpha() else " " for c in word).split()]


@dataclass
class WordLabeller:
    """Weights of the fitted field. ``known`` remembers words' evidence within a worker."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    evidence: np.ndarray | None = None

    def look_up(self, words: list[str]) -> np.ndarray:
        """Evidence for each language, (words, languages)."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.evidence = {}, None
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            slots, starts = word_slots(new)
            rows = np.add.reduceat(self.weights[slots], starts, axis=0)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.evidence = rows if self.evidence is None else np.concatenate([self.evidence, rows])
        return self.evidence[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def shares(self, texts: list[str]) -> np.ndarray:
        """Expected share of each language among each text's words; zeros without words."""
        found = [words_of(t) for t in texts]
        sizes = np.array([len(w) for w in found], np.int64)
        result = np.zeros((len(texts), len(self.languages)))
        filled = np.flatnonzero(sizes)
        if len(filled) and self.languages:
            evidence = self.look_up([w for ws in found for w in ws])
            chances = word_chances(evidence, sizes[filled], self.transitions)
            starts = np.r_[0, np.cumsum(sizes[filled])[:-1]]
            result[filled] = np.add.reduceat(chances, starts, axis=0) / sizes[filled][:, None]
        return result


def word_slots(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of all words' features, and where each word's begin."""
    slots, starts = [], []
    digest = zlib.crc32
    for word in words:
        starts.append(len(slots))
        marked = f"^{word}$"
        parts = {marked, *(marked[i:i + 3] for i in range(len(marked) - 2)),
                 *(marked[:i] for i in (2, 4)), *(marked[-i:] for i in (2, 4))}
        slots.extend(digest(p.encode()) % SLOTS for p in parts)
    return np.array(slots, np.int64), np.array(starts, np.int64)


def word_chances(evidence: np.ndarray, sizes: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Forward-backward over many texts at once: P(language) of every word.

    Before a text's first word every language is equally likely.

    Texts are cut into blocks of words. The effect of a whole block is a small
    matrix, so messages first hop from block to block and are then completed
    inside all blocks together; a long text takes few steps more than a short one.
    """
    states = evidence.shape[1]
    blocks = -(-sizes // _BLOCK)
    first = np.r_[0, np.cumsum(blocks)[:-1]]
    row = np.repeat(first * _BLOCK - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(len(evidence))
    factor = np.ones((int(blocks.sum()) * _BLOCK, states))
    factor[row] = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    real = np.zeros(len(factor), bool)
    real[row] = True
    factor, real = factor.reshape(-1, _BLOCK, states), real.reshape(-1, _BLOCK)
    moves = np.exp(transitions)

    effect = np.broadcast_to(np.eye(states), (len(factor), states, states))
    for i in range(_BLOCK):
        after = (effect @ moves) * factor[:, i, None, :]
        effect = np.where(real[:, i, None, None], after / after.sum(axis=(1, 2), keepdims=True), effect)

    into = np.ones((len(factor), states)) / states
    back = np.ones((len(factor), states)) / states
    for hop in range(1, int(blocks.max())):
        at = first[blocks > hop] + hop
        message = np.einsum("bi,bij->bj", into[at - 1], effect[at - 1])
        into[at] = message / message.sum(axis=1, keepdims=True)
        at = (first + blocks - 1 - hop)[blocks > hop]
        message = np.einsum("bij,bj->bi", effect[at + 1], back[at + 1])
        back[at] = message / message.sum(axis=1, keepdims=True)

    forward = np.empty_like(factor)
    for i in range(_BLOCK):
        into = np.where(real[:, i, None], (into @ moves) * factor[:, i], into)
        into = into / into.sum(axis=1, keepdims=True)
        forward[:, i] = into
    for i in range(_BLOCK - 1, -1, -1):
        forward[:, i] *= back
        back = np.where(real[:, i, None], (back * factor[:, i]) @ moves.T, back)
        back = back / back.sum(axis=1, keepdims=True)
    chances = forward.reshape(-1, states)[row]
    return chances / chances.sum(axis=1, keepdims=True)


def is_held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == HELD_OUT, F.lit(False))


def document_languages(documents: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every row.

    Learns from the text and lang of documents that are not held out; the
    prediction itself sees only the text. score is the expected share of the
    text's words in lang_pred. A text that is null or has no letter, and every
    text when nothing could be learned, is ``und`` with score 0. Repeated rows
    are predicted alike; other columns are ignored.
    """
    learned = fit_languages(pick(documents, "doc_id", "text", "lang")
                            .where(~is_held_out(F.col("doc_id"))))
    source = pick(documents, "doc_id", "text").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.coalesce("text", F.lit("")))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*learned.languages, UNKNOWN], object)
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            shares = np.c_[learned.shares([str(t) for t in batch.column(2)]), np.zeros(batch.num_rows)]
            shares[shares.sum(axis=1) == 0, -1] = 1e-12
            best = shares.argmax(axis=1)
            score = np.clip(np.round(shares.max(axis=1), 6), 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(names[best], pa.string()), pa.array(score)],
                names=["doc_id", "held_out", "lang_pred", "score"])

    return source.mapInArrow(
        predict, f"doc_id {id_type}, held_out boolean, lang_pred string, score double")


def training_ids(labelled: DataFrame, each: int) -> DataFrame:
    """doc_id and lang of up to ``each`` documents per language; no text is moved for it.

    Documents are ranked in parts first, so a language with very many of them
    doesn't rank them all in one task.
    """
    ids = labelled.where("text is not null and lang is not null").select(
        "doc_id", "lang", F.xxhash64("doc_id").alias("drawn"))
    order = ["drawn", "doc_id"]
    part = F.pmod("drawn", F.lit(RANKED_PARTS))
    for key in (["lang", part], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
        ids = ids.withColumn("rank", rank).where(F.col("rank") <= each)
    return ids.select("doc_id", "lang")


def fit_languages(labelled: DataFrame, each: int = TRAINING_DOCUMENTS) -> WordLabeller:
    """Fit on pieces of up to ``each`` documents per language, so rare ones are learned too.

    Pieces of different documents are put one after the other, so the
    transitions are learned from text that does switch language.
    """
    sample = (labelled.join(F.broadcast(training_ids(labelled, each)), ["doc_id", "lang"], "left_semi")
              .select("lang", "text").mapInArrow(_pieces, "lang string, words array<string>").collect())
    # In an order of their own, so that the fit doesn't depend on how the table is stored.
    pieces = sorted((row["lang"], row["words"]) for row in sample)
    languages = sorted({lang for lang, _ in pieces})
    order = np.random.default_rng(0).permutation(len(pieces))
    words = [w for i in order for w in pieces[i][1]]
    labels = np.array([languages.index(pieces[i][0]) for i in order for _ in pieces[i][1]], np.int64)
    return train(languages, words, labels)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for lang, text in zip(batch.column(0), batch.column(1)):
            words = words_of(str(text))
            starts = {len(words) * i // PIECES for i in range(PIECES)}
            found += [(str(lang), words[s:s + PIECE_WORDS]) for s in starts if words]
        langs, words = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(words, pa.list_(pa.string()))],
            names=["lang", "words"])


def train(languages: list[str], words: list[str], labels: np.ndarray, rounds: int = 40,
          rate: float = 0.3, shrink: float = 1e-6) -> WordLabeller:
    """Maximum likelihood of the labels by gradient steps over forward-backward chances."""
    states = len(languages)
    weights, transitions = np.zeros((SLOTS, states)), np.zeros((states, states))
    if not words:
        return WordLabeller(languages, weights, transitions)
    distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
    number = np.fromiter(map(distinct.__getitem__, words), np.int64, len(words))
    slots, starts = word_slots(list(distinct))
    used, column = np.unique(slots, return_inverse=True)
    owner = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(slots)]))
    local, seen = np.zeros((len(used), states)), np.full((len(used), states), 1e-8)
    moves_seen = np.full((states, states), 1e-8)
    truth = np.eye(states)[labels]
    sizes = np.full(-(-len(words) // 600), 600)
    sizes[-1] = len(words) - 600 * (len(sizes) - 1)
    pairs = truth[:-1].T @ truth[1:]
    for _ in range(rounds):
        evidence = np.add.reduceat(local[column], starts, axis=0)[number]
        chances = word_chances(evidence, sizes, transitions)
        miss = truth - chances
        by_word = np.stack([np.bincount(number, miss[:, s], len(starts)) for s in range(states)], 1)
        step = np.stack([np.bincount(column, by_word[owner, s], len(used)) for s in range(states)], 1)
        step = step / len(words) - shrink * local
        seen += step ** 2
        local += rate * step / np.sqrt(seen)
        # Expected moves given the neighbours' chances, against the moves that occur.
        joint = chances[:-1, :, None] * np.exp(transitions)[None] * chances[1:, None, :]
        expected = (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        move_step = (pairs - expected) / len(words)
        moves_seen += move_step ** 2
        transitions = transitions + 0.1 * move_step / np.sqrt(moves_seen)
    weights[used] = local
    return WordLabeller(languages, weights, transitions)
