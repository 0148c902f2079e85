"""Streaming Viterbi segmentation of text into vocabulary pieces.

The search keeps one backpointer per character boundary: the last piece of the best path ending there. Only boundaries
within one piece length of the current position can be extended. Once the paths to all of them share a boundary,
everything before it is final and can be emitted and discarded.

Convergence is guaranteed between two characters that are never adjacent in any piece, such as at the start of a word.
Short spans between these points are searched as a vectorized NumPy batch, and longer spans are streamed individually.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, chain, islice, pairwise
from math import inf
from sys import intern

import numpy as np
import pandas as pd

from clickloom.llm.arrays import mix, counts_to_offsets

# The last piece of the best path to a boundary, and the score of that path.
Step = tuple[str, float]
# Selects the next step, given the candidate pieces ending at a new boundary (longest first) and the previous steps.
PathRule = Callable[[Sequence[str], Sequence[Step]], Step]
_WindowState = tuple[str, tuple[Step, ...]]

_CODE_POINT_BITS = 21
_SLOT_BITS = 21
_MAX_CACHE_ENTRIES = 1 << 18
_MAX_CACHED_TRANSITIONS = 650_000
_UNKNOWN_PENALTY = 10.0
# Maximum span length for vectorized search, and the number of characters between convergence checks on longer spans.
_STRIDE = 64


class _MemoCache(dict):
    """Memoizes a function so that a cache hit costs only a dict lookup. The cache is cleared when full."""

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, key: Hashable):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        result = self[key] = self._function(key)
        return result


class Segmenter:
    """Segments text using the vocabulary ``ids``. Out-of-vocabulary characters are encoded as ``~code_point``."""

    def __init__(self, ids: Mapping[str, int], rule: PathRule) -> None:
        self._windows = _WindowTransitionCache(ids, rule)
        bigrams = {pair for piece in ids for pair in pairwise(map(ord, piece))}
        self._joinable = pd.Index(
            [left << _CODE_POINT_BITS | right for left, right in bigrams], np.int64
        )

    def segment(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        text_offsets = counts_to_offsets([len(text) for text in texts])
        converged = np.ones(len(code_points) + 1, bool)
        converged[1:-1] = (
            self._joinable.get_indexer(
                code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
            )
            < 0
        )
        converged[text_offsets] = True
        boundaries = np.flatnonzero(converged)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)

        # Token ids are written in order within their own span, possibly leaving gaps.
        ids = np.empty(len(code_points), np.int32)
        has_token = np.zeros(len(code_points), bool)
        self._windows.forget_if_full()
        for positions, piece_ids in self._lockstep(
            code_points, starts[lengths <= _STRIDE], lengths[lengths <= _STRIDE]
        ):
            ids[positions], has_token[positions] = piece_ids, True
        for start, length in zip(starts[lengths > _STRIDE], lengths[lengths > _STRIDE]):
            piece_ids = np.fromiter(
                chain.from_iterable(
                    self.stream(code_points[start : start + length].data)
                ),
                np.int32,
            )
            (
                ids[start : start + len(piece_ids)],
                has_token[start : start + len(piece_ids)],
            ) = (piece_ids, True)
        positions = np.flatnonzero(has_token)
        return ids[positions], np.searchsorted(positions, text_offsets)

    def stream(self, code_points: Iterable[int]) -> Iterator[list[int]]:
        """Segment a stream of code points, yielding lists of token ids once they are final."""
        cache = self._windows
        states = accumulate(code_points, cache.follow, initial=0)
        history = list(islice(states, _STRIDE))
        for next_state in states:
            boundary = cache.convergence(history)
            yield cache.path_to(history, boundary)
            history = [
                *history[boundary:],
                next_state,
                *islice(states, max(_STRIDE, len(history) - boundary)),
            ]
        yield cache.path_to(history, len(history) - 1)

    def _lockstep(
        self, code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Advance all spans one character at a time, then backtrack to yield their pieces' last positions and ids."""
        cache = self._windows
        history = np.empty(len(code_points), np.int64)
        sort_order = np.argsort(lengths.astype(np.uint8), kind="stable")
        starts, lengths, states = (
            starts[sort_order],
            lengths[sort_order],
            np.zeros(len(starts), np.int64),
        )
        for step in range(lengths.max(initial=0)):
            positions = starts[np.searchsorted(lengths, step, "right") :] + step
            history[positions] = states = cache.follow_all(
                states[-len(positions) :], code_points[positions]
            )
        positions = starts + lengths - 1
        last_ids = np.array(cache.last_ids)
        last_sizes = np.array(cache.last_sizes)
        while len(positions):
            states = history[positions]
            yield positions, last_ids[states]
            positions = positions - last_sizes[states]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )


class _WindowTransitionCache:
    """Assigns ids to window states and caches the transitions between them. State 0 is the start of a span.

    A state holds everything the search needs at a boundary: the pending text that may still extend to a piece, and the
    steps to the boundaries within it. Scores are relative to the latest step, so equivalent states share an id.
    """

    def __init__(self, ids: Mapping[str, int], rule: PathRule) -> None:
        self._ids, self._rule, self._endings = ids, rule, _MemoCache(self._find_endings)
        self._prefixes = {
            piece[:length] for piece in ids for length in range(len(piece))
        } | {""}
        self._begin()

    def forget_if_full(self) -> None:
        if len(self._moves) > _MAX_CACHED_TRANSITIONS:
            self._begin()

    def follow(self, state_id: int, code_point: int) -> int:
        transition_key = state_id << _CODE_POINT_BITS | code_point
        if transition_key not in self._moves:
            pending_text, steps = self._contents[state_id]
            pending_text, candidates = self._endings[pending_text + chr(code_point)]
            steps = (*steps, self._rule(candidates, steps))[-len(pending_text) - 1 :]
            if latest_score := steps[-1][1]:
                steps = tuple((piece, score - latest_score) for piece, score in steps)
            self._moves[transition_key] = self._number((pending_text, steps))
        return self._moves[transition_key]

    def follow_all(self, state_ids: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Vectorized :meth:`follow`, using a direct-mapped cache where a collision overwrites the older transition."""
        transition_keys = state_ids << _CODE_POINT_BITS | code_points
        entries = self._slots.take(_slot(transition_keys), axis=0)
        is_miss = entries[:, 0] != transition_keys
        missing_keys, inverse = np.unique(transition_keys[is_miss], return_inverse=True)
        next_states = np.array(
            [
                self.follow(*divmod(key, 1 << _CODE_POINT_BITS))
                for key in missing_keys.tolist()
            ],
            np.int64,
        )
        self._slots[_slot(missing_keys)], entries[is_miss, 1] = (
            np.column_stack([missing_keys, next_states]),
            next_states[inverse],
        )
        return entries[:, 1]

    def convergence(self, history: Sequence[int]) -> int:
        """Return the last boundary in ``history`` shared by the paths to all boundaries of the latest state."""
        frontier = set(
            range(len(history) - len(self._contents[history[-1]][1]), len(history))
        )
        while len(frontier) > 1:
            latest = max(frontier)
            frontier.remove(latest)
            frontier.add(latest - self.last_sizes[history[latest]])
        return frontier.pop()

    def path_to(self, history: Sequence[int], boundary: int) -> list[int]:
        path = []
        while boundary:
            path.append(self.last_ids[history[boundary]])
            boundary -= self.last_sizes[history[boundary]]
        return path[::-1]

    def _begin(self) -> None:
        self._moves: dict[int, int] = {}
        self._numbers: dict[_WindowState, int] = {}
        self._contents: list[_WindowState] = []
        self._slots = np.full((1 << _SLOT_BITS, 2), -1)
        self.last_ids, self.last_sizes = array("i"), array("i")
        self._number(("", (("", 0.0),)))

    def _number(self, state: _WindowState) -> int:
        state_id = self._numbers.setdefault(state, len(self._contents))
        if state_id == len(self._contents):
            piece = state[1][-1][0]
            self._contents.append(state)
            self.last_ids.append(
                self._ids[piece] if piece in self._ids else ~ord(piece or "\0")
            )
            self.last_sizes.append(len(piece))
        return state_id

    def _find_endings(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix of ``text`` that may extend to a piece, and the suffixes that are candidate pieces."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pending_text = next(suffix for suffix in suffixes if suffix in self._prefixes)
        return intern(pending_text), tuple(
            intern(suffix)
            for suffix in suffixes
            if suffix in self._ids or len(suffix) == 1
        )


def likeliest_path(scores: Mapping[str, float]) -> PathRule:
    """Build the unigram path rule: select the highest total score, breaking ties by the longer last piece."""
    unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY

    def select_step(candidates: Sequence[str], previous_steps: Sequence[Step]) -> Step:
        steps = [
            (piece, previous_steps[-len(piece)][1] + scores.get(piece, unknown_score))
            for piece in candidates
        ]
        return max(steps, key=lambda step: step[1])

    return select_step


def merge_path(scores: Mapping[str, float]) -> PathRule:
    """Build the path rule for BPE models, whose scores are merge priorities and cannot be summed.

    A path matches the BPE output if and only if running BPE on the text of each adjacent pair reproduces that pair.
    Such transitions score 0 and all others negative infinity, leaving exactly one path to each boundary.
    """

    def is_valid_pair(pair: tuple[str, str]) -> bool:
        parts = list("".join(pair))
        while len(parts) > 1:
            priorities = [
                scores.get(left + right, -inf) for left, right in pairwise(parts)
            ]
            if (max_priority := max(priorities)) == -inf:
                break
            merge_index = priorities.index(max_priority)
            parts[merge_index] += parts.pop(merge_index + 1)
        return parts[-1] == pair[1]

    valid_pair_cache = _MemoCache(is_valid_pair)
    step_cache = _MemoCache(lambda piece: (piece, 0.0))

    def select_step(candidates: Sequence[str], previous_steps: Sequence[Step]) -> Step:
        for piece in candidates:
            if (
                len(piece) == 1
                or valid_pair_cache[previous_steps[-len(piece)][0], piece]
            ):
                break
        return step_cache[piece]

    return select_step


def _slot(transition_keys: np.ndarray) -> np.ndarray:
    return (mix(transition_keys.view(np.uint64)) >> 64 - _SLOT_BITS).view(np.int64)
