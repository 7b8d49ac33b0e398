"""Streaming Viterbi search for the best segmentation of a text into subword pieces.

The search stores a score and a backpointer for each boundary since its last commit. Only boundaries
within one piece length of the end can still be extended. Once their paths all converge on an
earlier boundary, the pieces before it are final, so they are emitted and dropped from the buffer.

A unigram model scores a transition with the piece's log probability. BPE scores are merge ranks,
which cannot be meaningfully summed. However, a sequence of pieces is the BPE encoding of its text
if and only if the same holds for every adjacent pair. A transition therefore scores 0 if BPE
reproduces the pair and negative infinity otherwise, so the only surviving path is the BPE encoding.
"""

from __future__ import annotations

import math
import sys
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np

from tillpoints.llm.piece_model import PieceModel

# In a unigram model, an out-of-vocabulary character scores this much below the rarest piece.
_UNKNOWN_PENALTY = 10.0

# Per-encoder cache limits, about 150 MB in total. A cache is cleared when it reaches its limit.
_MAX_SEGMENT_BYTES = 6_000_000
_MAX_MOVES_AND_STEPS = 600_000

_NOT_IN_UTF8 = b"\xff"


class _BoundedCache(dict):
    """Memoization cache that is cleared when the total length of its keys reaches ``capacity``."""

    def __init__(self, compute: Callable, capacity: int):
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._held = 0

    def __missing__(self, key):
        if self._held >= self._capacity:
            self.clear()
            self._held = 0
        self._held += len(key)
        self[key] = value = self._compute(key)
        return value


def _find_convergence_point(backpointers: list[str], num_active: int) -> int:
    """Return the latest boundary shared by the paths to the last ``num_active`` boundaries."""
    frontier = set(range(len(backpointers) - num_active, len(backpointers)))
    while len(frontier) > 1:
        latest = max(frontier)
        frontier.remove(latest)
        frontier.add(latest - len(backpointers[latest]))
    return frontier.pop()


def _backtrack(backpointers: list[str], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(backpointers[boundary])
        boundary -= len(pieces[-1])
    return pieces[::-1]


def _find_safe_splits(pieces: Iterable[str]) -> np.ndarray:
    """Return a mask of the byte pairs that span a character boundary and occur in no piece."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for left, right in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        can_split[left, right] = False
    return can_split


class Encoder:
    """Encodes text into a model's token IDs, caching recent results in bounded memory."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._longest = max(map(len, model.scores))
        self._prefixes = {
            piece[:end] for piece in model.scores for end in range(len(piece) + 1)
        }
        self._unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        self._is_cut = _find_safe_splits(model.scores)
        self._stretch_ids = _BoundedCache(self._search, _MAX_SEGMENT_BYTES)
        self._piece_ids = _BoundedCache(
            lambda piece: array("i", model.ids_of(piece)), 32 * len(model)
        )
        # Transitions are cached by prefix and next character; scores by piece and previous piece.
        self._moves: dict[str, dict[str, tuple]] = defaultdict(dict)
        self._steps: dict[str, dict[str, float]] = defaultdict(dict)
        self._remembered = 0

    def _remember(self, cache: dict, key: str, value):
        self._remembered += 1
        if self._remembered % _MAX_MOVES_AND_STEPS == 0:
            for subcache in [*self._moves.values(), *self._steps.values()]:
                subcache.clear()
        cache[key] = value
        return value

    def _move(self, prefix: str, character: str) -> tuple:
        """Consume a character and return the next prefix, its transitions and the pieces ending here."""
        extended = prefix + character
        suffixes = [sys.intern(extended[start:]) for start in range(len(extended) + 1)]
        next_prefix = next(suffix for suffix in suffixes if suffix in self._prefixes)
        pieces = (
            suffix
            for suffix in suffixes
            if suffix in self.model.scores or len(suffix) == 1
        )
        candidates = tuple((piece, -len(piece), self._steps[piece]) for piece in pieces)
        transition = next_prefix, self._moves[next_prefix], candidates
        return self._remember(self._moves[prefix], character, transition)

    def _step_score(self, previous: str, piece: str) -> float:
        if not self.model.is_bpe:
            return self.model.scores.get(piece, self._unknown_score)
        get_rank = self.model.scores.get
        neg_inf = -math.inf
        symbols = list(previous + piece)
        ranks = [get_rank(left + right, neg_inf) for left, right in pairwise(symbols)]
        while ranks and (best_rank := max(ranks)) > neg_inf:
            i = ranks.index(best_rank)
            symbols[i] += symbols.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(symbols[i - 1] + symbols[i], neg_inf)
            if i < len(ranks):
                ranks[i] = get_rank(symbols[i] + symbols[i + 1], neg_inf)
        return (
            0.0 if symbols == ([previous, piece] if previous else [piece]) else neg_inf
        )

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Segment preprocessed text of any length, yielding each piece soon after it is final."""
        backpointers, scores = [""], [0.0]
        prefix = ""
        transitions = self._moves[""]
        chars_until_check = self._longest
        has_single_path = self.model.is_bpe
        neg_inf = -math.inf
        for character in characters:
            transition = transitions.get(character) or self._move(prefix, character)
            prefix, transitions, candidates = transition
            best_piece, best_score = character, neg_inf
            for piece, start, score_cache in candidates:
                previous = backpointers[start]
                if (step_score := score_cache.get(previous)) is None:
                    step_score = self._remember(
                        score_cache, previous, self._step_score(previous, piece)
                    )
                if (score := scores[start] + step_score) > best_score:
                    best_piece, best_score = piece, score
                    if has_single_path:
                        break
            backpointers.append(best_piece)
            scores.append(best_score)
            if not (chars_until_check := chars_until_check - 1):
                convergence_point = _find_convergence_point(
                    backpointers, len(prefix) + 1
                )
                yield from _backtrack(backpointers, convergence_point)
                del backpointers[:convergence_point], scores[: -self._longest]
                # Check less often while paths have not converged, to keep the search linear.
                chars_until_check = max(self._longest, len(backpointers) // 8)
        yield from _backtrack(backpointers, len(backpointers) - 1)

    def _search(self, chunk: bytes) -> bytes:
        return b"".join(map(self._piece_ids.__getitem__, self.segment(chunk.decode())))

    def encode(self, text: str) -> array:
        """Return the token IDs for a text.

        All paths converge between two characters that are never adjacent within a piece. The text
        is split at these points into chunks, mostly words, and each chunk's result is cached.
        """
        data = np.frombuffer(self.model.prepare(text).encode(), np.uint8)
        split_points = (
            np.flatnonzero(self._is_cut.take(data[:-1] * np.uint16(256) + data[1:])) + 1
        )
        chunks = (
            np.insert(data, split_points, ord(_NOT_IN_UTF8))
            .tobytes()
            .split(_NOT_IN_UTF8)
        )
        return array("i", b"".join(map(self._stretch_ids.__getitem__, chunks)))
