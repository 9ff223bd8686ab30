"""Splitting text for byte-level BPE vocabularies, and reading their files."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

# A space with text on both sides always starts a new word of the vocabulary's
# split, so text may be cut there and equal words looked up instead of redone.
_LOOSE_SPACE = re.compile(r"\s |[ ]\s|^ | $")
# The vocabulary's word split; letters come first only because they are commonest.
SPLIT = r" ?\p{L}+| ?\p{N}+|'(?:s|t|re|ve|m|ll|d)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WORDS = regex.compile(SPLIT)
# Blocks in which no letter or digit was added since the tokenizer library's tables.
_SETTLED = regex.compile(
    r"[\x00-՗֐-࡟ऀ-௿Ḁ-⁯₠-⯿　-ヿ"
    r"一-鿿가-힣＀-￯\U0001f300-\U0001f64f]*+")

# A pair of symbols is one integer: the left one above the right one. NO_SYMBOL is in no pair.
PAIR_BITS = 24
NO_SYMBOL = (1 << PAIR_BITS) - 1


def vocabulary_text(path: str | None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file; by default ``name`` in the TOKENIZER_DIR folder.

    The file is read where the job is submitted and travels with the tasks, so
    executors need no copy of it.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def spaced_words(text: str) -> list[str] | None:
    """The text cut at its single spaces, or None where spaces are not single."""
    return None if _LOOSE_SPACE.search(text) else text.split(" ")


class BytePairs:
    """Merge ranks, added tokens and word split of one byte-level BPE file."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        plain = (model["type"] == "BPE" and spec["normalizer"] is None
                 and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                 and not split.get("add_prefix_space") and not model.get("ignore_merges"))
        added = spec["added_tokens"]
        if not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        vocab = model["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {vocab[a] << PAIR_BITS | vocab[b]: i for i, (a, b) in enumerate(merges)}
        self.made = [vocab[a + b] for a, b in merges]
        self.vocab = vocab
        self.byte_symbols = [vocab[letter] for letter in _byte_letters()]
        names = sorted((t["content"] for t in added), key=len, reverse=True)
        self.spaced_names = any(re.search(r"\s", n) for n in names)
        self.added = re.compile("|".join(map(re.escape, names))) if names else None
        self.library = Tokenizer.from_str(content)

    def words(self, text: str) -> list[str]:
        """The words merged separately (added tokens must be cut out before)."""
        if _SETTLED.fullmatch(text):
            return _WORDS.findall(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def is_settled(self, text: str) -> bool:
        """Whether every library splits the text alike and it holds no added token."""
        return bool(_SETTLED.fullmatch(text)) and not (self.added and self.added.search(text))

    def quick_encoding(self) -> tiktoken.Encoding | None:
        """The same merges in the faster library, which ranks a merge by the id it makes.

        None where ids do not rise with the merges. Only for settled text.
        """
        if self.made != sorted(self.made):
            return None
        value = {letter: byte for byte, letter in enumerate(_byte_letters())}
        ranks = {bytes(map(value.__getitem__, token)): i for token, i in self.vocab.items()
                 if all(letter in value for letter in token)}
        return tiktoken.Encoding("merges", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def symbols(self, word: str) -> list[int]:
        """One symbol per UTF-8 byte."""
        return list(map(self.byte_symbols.__getitem__, word.encode("utf-8")))


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: printable Latin-1 for itself, others from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


@lru_cache(maxsize=2)
def load(content: str) -> BytePairs:
    return BytePairs(content)
