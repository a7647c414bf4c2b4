"""Count the tokens of texts by merging many words at once.

Byte-pair encoding joins, again and again, the pair of neighbouring symbols that
the tokenizer ranks lowest. Here the words of many documents lie in one ragged
array, and each step joins the lowest pair of every word at the same time. Only
the number of symbols that remain is kept.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from netreach.llm.plain_words import PlainWords
from netreach.llm.text import blocks, distinct, split_words

_NONE = np.iinfo(np.int64).max
# So many words are merged at once, so that they fit the processor's cache.
WORDS_TOGETHER = 8_000
CHARS_TOGETHER = 4_000_000


class Merges:
    """The merge table of a tokenizer file (byte-pair encoding, no unknown token)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        if model["type"] != "BPE":
            raise ValueError(f"not a byte-pair encoding: {path}")
        self.vocab, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        self.size = max(self.vocab.values()) + 1
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        keys = np.array([self.vocab[a] * self.size + self.vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.joined = np.array([self.vocab[a + b] for a, b in pairs], np.int64)
        # The symbol of each character within a word and at its end; -1 for those that the vocabulary lacks.
        letters = [(ord(symbol[0]), symbol[1:], id) for symbol, id in self.vocab.items() if symbol[1:] in ("", self.end)]
        self.within, self.final = np.full((2, max(point for point, _, _ in letters) + 2), -1, np.int64)
        for point, end, id in letters:
            if not end:
                self.within[point] = id
            if end == self.end:
                self.final[point] = id

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NONE)

    def count(self, words: list[str]) -> np.ndarray:
        """How many symbols of each word remain when no more pair can be joined."""
        parts = [self._count(words[start:start + WORDS_TOGETHER]) for start in range(0, len(words), WORDS_TOGETHER)]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)

    def _count(self, words: list[str]) -> np.ndarray:
        """Join the lowest pair of every word until none is left.

        A pair that overlaps itself, as in a run of one letter, is joined from the
        left. Characters that the vocabulary lacks are left out, as the library does.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        points = np.minimum(points, len(self.within) - 1)
        flat, owner = self.within[points], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths)[lengths > 0] - 1
        flat[ends] = self.final[points[ends]]
        flat, owner = flat[flat >= 0], owner[flat >= 0]
        counts = np.bincount(owner, minlength=len(words))
        # The rank of each symbol with the next one of its word.
        ranks = np.full(len(flat), _NONE)
        self._rank_at(np.arange(len(flat)), flat, owner, ranks)
        while len(flat):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.r_[starts, len(flat)]))
            # Words in which no pair can be joined are finished.
            stay = lowest < _NONE
            first = np.flatnonzero((ranks == lowest) & stay)
            # Of a run of overlapping pairs every other one is joined.
            where = np.arange(len(first))
            run_start = np.maximum.accumulate(np.where(np.diff(first, prepend=-2) > 1, where, 0))
            first = first[(where - run_start) % 2 == 0]
            flat[first] = self.joined[ranks[first]]
            np.subtract.at(counts, owner[first], 1)
            stay[first + 1] = False
            first = (np.cumsum(stay) - 1)[first]
            flat, owner, ranks = flat[stay], owner[stay], ranks[stay]
            self._rank_at(first, flat, owner, ranks)
            self._rank_at(first[first > 0] - 1, flat, owner, ranks)
        return counts

    def _rank_at(self, at: np.ndarray, flat: np.ndarray, owner: np.ndarray, ranks: np.ndarray) -> None:
        """Set the ranks of the symbols at these places anew."""
        ranks[at] = _NONE
        at = at[at < len(flat) - 1]
        at = at[owner[at] == owner[at + 1]]
        ranks[at] = self.rank(flat[at], flat[at + 1])


class Counter(dict):
    """Token counts of texts; this dict maps words to their counts.

    It is emptied when it holds ``most`` words. Splitting texts at white space first
    needs a tokenizer that drops white space.
    """

    MARK = "\x01"

    def __init__(self, path: str, most: int = 600_000):
        super().__init__()
        self.tokenizer, self.merges, self.most = Tokenizer.from_file(path), Merges(path), most
        self.plain = PlainWords(self.tokenizer)
        if self.parts(" ") or self.parts("a b") != self.parts("a") + self.parts("b"):
            raise ValueError(f"the tokenizer keeps white space: {path}")
        self.mark, = self.parts(self.MARK)
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def parts(self, text: str) -> list[str]:
        """What the library's own rules for normal forms and splits make of a text."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if text else []

    def learn(self, new: list[str]) -> None:
        """Count the tokens of new words, most of which are letters with punctuation after them."""
        cuts = {word: cut for word in new if (cut := self.plain.cut(word))}
        stems = [stem for stem in {stem for stem, _ in cuts.values()} if stem not in self]
        self.update(zip(stems, self.merges.count("\n".join(stems).translate(self.plain.spelling).split("\n")).tolist()))
        tails = {tail for _, tail in cuts.values()}
        self._learn_others({word for word in tails.union(new) if word not in self and word not in cuts})
        self.update([(word, self[stem] + self[tail]) for word, (stem, tail) in cuts.items()])

    def _learn_others(self, new: set[str]) -> None:
        """Count the tokens of words that need all rules. Special strings within them count as one each.

        Words are split together, with a mark between them; those that hold the mark
        or a special string are split one by one.
        """
        single = {word for word in new if self.MARK in word or self.special.search(word)}
        order = [*new.difference(single), *single]
        counts = np.zeros(len(order), np.int64)
        parts, owner, word = [], [], 0
        for part in self.parts(f" {self.MARK} ".join(order[:len(order) - len(single)])):
            if part == self.mark:
                word += 1
            else:
                parts.append(part)
                owner.append(word)
        for i in range(len(order) - len(single), len(order)):
            pieces = self.special.split(order[i])
            counts[i] = len(pieces) - 1
            split = [part for piece in pieces for part in self.parts(piece)]
            parts += split
            owner += [i] * len(split)
        if parts:
            np.add.at(counts, owner, self.merges.count(parts))
        self.update(zip(order, counts.tolist()))

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text, the texts' words being merged together some millions of characters at a time."""
        totals = np.zeros(len(texts), np.int64)
        some, owners, size = [], [], 0
        for i, text in enumerate(texts):
            for block in blocks(text):
                some.append(block)
                owners.append(i)
                size += len(block)
                if size >= CHARS_TOGETHER:
                    np.add.at(totals, owners, self._count(some))
                    some, owners, size = [], [], 0
        if some:
            np.add.at(totals, owners, self._count(some))
        return totals.tolist()

    def _count(self, texts: list[str]) -> np.ndarray:
        found, which, ends = distinct(split_words(texts))
        new = [word for word in found if word not in self]
        if len(self) + len(new) > self.most:
            self.clear()
            new = found
        self.learn(new)
        counts = np.fromiter(map(self.__getitem__, found), np.int64, len(found))
        return np.diff(np.r_[0, np.cumsum(counts[which.to_numpy()])][ends])


_counters: dict[str, Counter] = {}


def token_count(text: Column, tokenizer: str) -> Column:
    """The number of tokens of ``text`` by the tokenizer file at ``tokenizer``, as a long.

    Counts are those of the tokenizers library without begin and end tokens. Null
    and empty texts have 0. Each executor reads the file at that path.
    """
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if tokenizer not in _counters:
            _counters[tokenizer] = Counter(tokenizer)
        return pd.Series(_counters[tokenizer].count(texts.tolist()), dtype="int64")

    return count(text)
