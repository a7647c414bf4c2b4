"""Encode texts to SentencePiece ids as the model's kind asks for, and decode them.

The scores of a BPE model rank its pieces: starting from single characters, the
neighbours that form the piece ranked highest are joined, until none form a piece.

The scores of a unigram model are log probabilities. Of all ways to cut a text into
pieces, a streaming Viterbi search finds the one with the highest sum of scores. It
holds only the characters that a piece may still reach back to, and commits ids as
soon as all paths that are still open run through one boundary.
"""

from __future__ import annotations

import re
from array import array
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"
# What an unknown character costs below the lowest score of a piece.
UNKNOWN_PENALTY = 10.0
# The rank of two neighbours that form no piece.
NEVER = float("inf")


class Pieces(dict):
    """A model's pieces. This dict maps words to the bytes of their ids.

    It is emptied when it holds ``most`` words. The model must not change its input
    beyond marking spaces, so that decoding gives back the exact text.
    """

    WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def __init__(self, path: str, most: int = 300_000):
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        self.most, self.unknown = most, model.unk_id()
        ids = range(model.vocab_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                        or model.is_unused(i))]
        # A piece marked to be always taken whole has no score; none costs more than the others.
        scores = {i: model.get_score(i) for i in plain}
        least = min(s for s in scores.values() if s > -1e8)
        self.scores = {model.id_to_piece(i): (max(score, least), i) for i, score in scores.items()}
        self.unknown_score = least - UNKNOWN_PENALTY
        self.reach = max(map(len, self.scores))
        proto = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
        self.is_bpe = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        self.ids = {piece: i for piece, (_, i) in self.scores.items()}
        self.ranks = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        # Pieces that are always taken whole, the longest that fits first.
        whole = sorted((p.piece for p in proto.pieces if p.type == p.USER_DEFINED), key=len, reverse=True)
        self.whole = re.compile(f"({'|'.join(map(re.escape, whole))})") if whole else None
        self.neighbours = {piece[n:n + 2] for piece in self.scores for n in range(len(piece) - 1)}
        # Pieces, and beginnings of pieces, which tell the search when to stop.
        self.begun = {piece[:n]: (-np.inf, -1) for piece in self.scores for n in range(1, len(piece))} | self.scores
        # Whether every space starts a piece, so that words can be encoded one by one.
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in self.scores)
        self.texts = [b""] * len(ids)
        for i in plain:
            self.texts[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.texts[i] = bytes([byte])

    def _spelled(self, char: str) -> list[int]:
        """Ids of a character that is no piece: its bytes, or unknown if the model has none."""
        return [self.bytes[b] for b in char.encode()] if self.bytes else [self.unknown]

    def merge(self, marked: str) -> list[int]:
        """Ids of ``marked`` by a BPE model, in which ``SPACE`` stands for spaces.

        Characters that are neighbours in no piece are never joined. The text is cut
        between them, so that a long one is held in short parts.
        """
        if len(marked) <= 50 and not self.whole:
            return self._ids(self._join_few(list(marked)))
        ids: list[int] = []
        for i, text in enumerate(self.whole.split(marked) if self.whole else [marked]):
            if i % 2:
                ids.append(self.ids[text])
                continue
            start = 0
            for end in range(1, len(text) + 1):
                if end == len(text) or text[end - 1:end + 1] not in self.neighbours:
                    part = list(text[start:end])
                    ids += self._ids(self._join_few(part) if len(part) <= 50 else self._join_many(part))
                    start = end
        return ids

    def _ids(self, symbols: list[str]) -> list[int]:
        try:
            return [self.ids[symbol] for symbol in symbols]
        except KeyError:
            return [i for symbol in symbols for i in ([self.ids[symbol]] if symbol in self.ids else self._spelled(symbol))]

    def _join_few(self, symbols: list[str]) -> list[str]:
        """``symbols`` joined to pieces: the pair ranked highest first, of equal ones the leftmost."""
        rank, never = self.ranks.get, NEVER
        ranks = [rank(a + b, never) for a, b in zip(symbols, symbols[1:])]
        while ranks:
            best = min(ranks)
            if best == never:
                break
            i = ranks.index(best)
            del ranks[i]
            joined = symbols[i] = symbols[i] + symbols.pop(i + 1)
            if i:
                ranks[i - 1] = rank(symbols[i - 1] + joined, never)
            if i < len(ranks):
                ranks[i] = rank(joined + symbols[i + 1], never)
        return symbols

    def _join_many(self, symbols: list[str]) -> list[str]:
        """The same in time that grows little faster than the number of symbols."""
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        pairs: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < size and (piece := symbols[left] + symbols[right]) in self.ranks:
                heappush(pairs, (self.ranks[piece], left, right, piece))

        for i in range(size - 1):
            offer(i, i + 1)
        while pairs:
            _, left, right, piece = heappop(pairs)
            # One of the two may have been joined to another neighbour since.
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != piece:
                continue
            symbols[left], symbols[right] = piece, ""
            after[left] = after[right]
            if after[left] < size:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [symbol for symbol in symbols if symbol]

    def search(self, marked: str) -> list[int]:
        """Ids of the best cut of ``marked``, in which ``SPACE`` stands for spaces."""
        ids: list[int] = []
        start = 0  # the text before is committed
        begun, longest, unknown = self.begun.get, len(marked), self.unknown_score
        check = 4 * self.reach
        # For each boundary from start on: the best score, the boundary before and the piece between.
        # There is room for all that pieces reach before the next check.
        size = min(longest, check + self.reach) + 1
        scores, before, pieces = [0.0] + [-np.inf] * (size - 1), [-1] * size, [-1] * size
        for at in range(longest):
            place = at - start
            score, single = scores[place], False
            for end in range(at + 1, longest + 1):
                found = begun(marked[at:end])
                if found is None:
                    break
                place += 1
                value, piece = found
                if piece >= 0:
                    if end == at + 1:
                        single = True
                    if score + value > scores[place]:
                        scores[place], before[place], pieces[place] = score + value, at, piece
            place = at - start + 1
            if not single and score + unknown > scores[place]:
                scores[place], before[place], pieces[place] = score + unknown, at, -1
            if place >= check:
                meet = self._meeting(before, start, at + 1)
                if meet > start:
                    ids += self._path(marked, before, pieces, start, meet)
                    scores, before, pieces = (x[meet - start:] for x in (scores, before, pieces))
                    start = meet
                check = at + 1 - start + 4 * self.reach
                more = min(longest - start, check + self.reach) + 1 - len(scores)
                scores += [-np.inf] * more
                before += [-1] * more
                pieces += [-1] * more
        return ids + self._path(marked, before, pieces, start, longest)

    def _meeting(self, before: list[int], start: int, at: int) -> int:
        """The last boundary that all open paths share, or ``start``.

        Open are the boundaries from which a later piece may start: ``at`` and
        those after it that a piece reaches already.
        """
        open_ends = {at} | {back for back in before[at + 1 - start:] if back >= start}
        while len(open_ends) > 1:
            last = max(open_ends)
            open_ends.remove(last)
            open_ends.add(max(before[last - start], start))
        return open_ends.pop()

    def _path(self, marked: str, before: list[int], pieces: list[int], start: int, end: int) -> list[int]:
        back: list[int] = []
        while end > start:
            piece, end = pieces[end - start], before[end - start]
            back += [piece] if piece >= 0 else reversed(self._spelled(marked[end]))
        return back[::-1]

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.merge(word) if self.is_bpe else self.search(word)).tobytes()
        if len(word) <= 50:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text, a space put before it. None and the empty text have none.

        A character that looks like the mark for spaces is spelled in bytes, so it
        isn't taken for a space when decoded.
        """
        if not text:
            return np.empty(0, np.int32)
        parts: list[bytes] = []
        for i, part in enumerate(text.split(SPACE)):
            if i:
                parts.append(np.array(self._spelled(SPACE), np.int32).tobytes())
            marked = (part if i else " " + part).replace(" ", SPACE)
            words = self.WORD.findall(marked) if self.by_word else [marked] * bool(marked)
            parts += map(self.__getitem__, words)
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.texts.__getitem__, np.asarray(ids).tolist())).decode(errors="replace")[1:]


_models: dict[str, Pieces] = {}


def _model(path: str) -> Pieces:
    """The model of this Python process, which tasks that follow each other share."""
    if path not in _models:
        _models[path] = Pieces(path)
    return _models[path]


def encode(text: Column, model: str) -> Column:
    """array<int> of the ids of ``text`` by the model file at ``model``, which each executor reads.

    Null and empty texts have no ids.
    """
    @F.arrow_udf("array<int>")
    def of(texts: pa.Array) -> pa.Array:
        # All ids of a batch in one array: as Python numbers they would take ten times the memory.
        coded = [_model(model).encode(text.as_py()) for text in texts]
        ends = np.cumsum([0, *map(len, coded)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([np.empty(0, np.int32), *coded]))
    # Spark repeats a deterministic function for each use of its column.
    return of.asNondeterministic()(text)


def decode(ids: Column, model: str) -> Column:
    """The text of an array of ids; for what ``encode`` gave, the exact text. Null gives null."""
    @F.arrow_udf("string")
    def of(ids: pa.Array) -> pa.Array:
        return pa.array((_model(model).decode(i.values.to_numpy(zero_copy_only=False)) if i.is_valid else None
                         for i in ids), pa.string())
    return of(ids)
