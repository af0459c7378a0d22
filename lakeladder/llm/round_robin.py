"""Deficit round-robin scheduling of token queues, resumable from any stream position.

In every cycle, each queue is credited its quantum and emits as many whole tokens as its credit
covers. The remainder carries over as its deficit (Shreedhar and Varghese, 1995). Quanta change only
when a queue is exhausted, so credit is piecewise linear in the cycle number. A task can therefore
compute the exact deficits left by all earlier tasks without waiting for them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from lakeladder.llm.arrays import offsets

# Credit uses fixed-point units so that all arithmetic is exact.
UNITS_PER_TOKEN = 1 << 16

_ROWS_PER_BATCH = 2048
# A flat round-robin's lookup tables grow quadratically with the number of queues.
_MAX_FLAT_QUEUES = 256


def allocate_quanta(
    backlog: np.ndarray, weights: np.ndarray, cycle_tokens: int
) -> np.ndarray:
    """Divide a cycle among the non-empty queues by weight. Zero-weight queues are served last."""
    shares = weights * (backlog > 0)
    if not shares.any():
        shares = backlog.astype(float)
    return np.ceil(shares / shares.sum() * cycle_tokens * UNITS_PER_TOKEN).astype(
        np.int64
    )


class RoundRobin:
    """Deficit round-robin scheduler that merges queues of the given sizes into one stream."""

    def __init__(self, sizes: np.ndarray, weights: np.ndarray, cycle_tokens: int):
        self._sizes = sizes
        self._queues = np.arange(len(sizes))
        self.total = int(sizes.sum())
        cycles = [0]
        credits = [np.zeros_like(sizes)]
        quanta = []
        while (backlog := sizes - credits[-1] // UNITS_PER_TOKEN).any():
            quanta.append(allocate_quanta(backlog, weights, cycle_tokens))
            credit_needed = sizes * UNITS_PER_TOKEN - credits[-1]
            is_active = quanta[-1] > 0
            cycles_until_empty = (
                -(-credit_needed[is_active] // quanta[-1][is_active])
            ).min()
            cycles.append(cycles[-1] + cycles_until_empty)
            credits.append(
                credits[-1] + np.minimum(cycles_until_empty * quanta[-1], credit_needed)
            )
        self._cycles = np.array(cycles)
        self._credits = np.array(credits)
        self._quanta = np.array([*quanta, np.zeros_like(sizes)])

    def position_of(self, queues: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return the stream position of each (queue, token index) pair."""
        cycles = self._last_cycle(
            lambda cycles: self._given(cycles, queues) <= token_idx, len(token_idx)
        )
        positions = token_idx - self._given(cycles, queues)
        for batch in _row_slices(len(token_idx)):
            is_earlier = self._queues < queues[batch, None]
            positions[batch] += self._given(
                cycles[batch, None] + is_earlier, self._queues
            ).sum(axis=1)
        return positions

    def given_by(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the tokens each queue emits before the corresponding stream position."""
        emitted = np.zeros_like(positions)
        for batch in _row_slices(len(positions)):
            unique_positions, inverse = np.unique(positions[batch], return_inverse=True)
            emitted[batch] = self._given_before(unique_positions)[
                inverse, queues[batch]
            ]
        return emitted

    def queues_between(self, start: int, stop: int) -> np.ndarray:
        """Return the queue scheduled at each stream position in ``[start, stop)``."""
        bounds = np.array([start, stop])
        first_cycle, last_cycle = self._cycle_at(bounds)
        emitted = self._given(
            np.arange(first_cycle, last_cycle + 2)[:, None], self._queues
        )
        run_lengths = np.diff(emitted.clip(*self._given_before(bounds)), axis=0)
        return np.tile(self._queues.astype(np.int16), len(run_lengths)).repeat(
            run_lengths.ravel()
        )

    def _given_before(self, positions: np.ndarray) -> np.ndarray:
        cycles = self._cycle_at(positions)[:, None]
        emitted = self._given(cycles, self._queues)
        run_lengths = self._given(cycles + 1, self._queues) - emitted
        cycle_offset = (positions - emitted.sum(axis=1))[:, None]
        return emitted + np.clip(
            cycle_offset - (run_lengths.cumsum(axis=1) - run_lengths), 0, run_lengths
        )

    def _given(self, cycles: np.ndarray, queues: np.ndarray) -> np.ndarray:
        """Count the tokens each queue emits before the corresponding cycle."""
        phase = np.searchsorted(self._cycles, cycles, "right") - 1
        phase_credit = (cycles - self._cycles[phase]) * self._quanta[phase, queues]
        return (self._credits[phase, queues] + phase_credit) // UNITS_PER_TOKEN

    def _cycle_at(self, positions: np.ndarray) -> np.ndarray:
        def has_started(cycles: np.ndarray) -> np.ndarray:
            return self._given(cycles[:, None], self._queues).sum(axis=1) <= positions

        return self._last_cycle(has_started, len(positions))

    def _last_cycle(
        self, predicate: Callable[[np.ndarray], np.ndarray], count: int
    ) -> np.ndarray:
        """Binary search for the last cycle at which each of ``count`` conditions is true."""
        cycles = np.zeros(count, np.int64)
        for bit in reversed(range(int(self._cycles[-1]).bit_length())):
            candidates = np.minimum(cycles + (1 << bit), self._cycles[-1])
            cycles = np.where(predicate(candidates), candidates, cycles)
        return cycles


class NestedRoundRobin:
    """Hierarchical scheduler that serves a large number of queues in proportion to their sizes.

    Each cycle is split recursively between the lower and upper halves of the queues. Every half
    carries over its deficit, so cycles are always full and no lookup table is needed.
    """

    def __init__(self, sizes: np.ndarray, cycle_tokens: int):
        self._levels = range((len(sizes) - 1).bit_length())[::-1]
        self._bounds = offsets(
            np.pad(sizes, (0, (1 << len(self._levels)) - len(sizes)))
        )
        self._cycle = cycle_tokens
        self.total = int(sizes.sum())

    def position_of(self, queues: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        cycles = np.zeros(len(token_idx), np.int64)
        for bit in reversed(range((self.total // self._cycle).bit_length())):
            candidates = cycles + (1 << bit)
            cycles = np.where(
                self._turns(candidates, queues)[0] <= token_idx, candidates, cycles
            )
        emitted_before, _, start = self._turns(cycles, queues)
        return start + token_idx - emitted_before

    def given_by(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        emitted_before, emitted_after, start = self._turns(
            positions // self._cycle, queues
        )
        return np.clip(
            emitted_before + positions - start, emitted_before, emitted_after
        )

    def queues_between(self, start: int, stop: int) -> np.ndarray:
        cycles = np.arange(start // self._cycle, stop // self._cycle + 1)
        first_queue = np.zeros_like(cycles)
        emitted = self._ends(cycles)
        for level in self._levels:
            lower = self._from_lower_half(first_queue, level, emitted)
            first_queue = np.stack(
                [first_queue, first_queue + (1 << level)], axis=-1
            ).ravel()
            emitted = np.stack([lower, emitted - lower], axis=-1).reshape(2, -1)
            first_queue = first_queue[emitted[1] > emitted[0]]
            emitted = emitted[:, emitted[1] > emitted[0]]
        return first_queue.repeat(emitted[1] - emitted[0])[start % self._cycle :][
            : stop - start
        ]

    def _turns(self, cycles: np.ndarray, queues: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each queue's emitted count before and after the cycle, and where its run starts."""
        emitted = self._ends(cycles)
        start = emitted[0]
        for level in self._levels:
            lower = self._from_lower_half(queues & -(2 << level), level, emitted)
            is_upper = queues >> level & 1
            start = start + is_upper * (lower[1] - lower[0])
            emitted = np.where(is_upper, emitted - lower, lower)
        return *emitted, start

    def _ends(self, cycles: np.ndarray) -> np.ndarray:
        return np.minimum(np.stack([cycles, cycles + 1]) * self._cycle, self.total)

    def _from_lower_half(
        self, first_queue: np.ndarray, level: int, emitted: np.ndarray
    ) -> np.ndarray:
        """Return the lower half's share of ``emitted`` for the subtree starting at ``first_queue``."""
        lower, upper = np.diff(
            [self._bounds[first_queue + (i << level)] for i in range(3)], axis=0
        )
        # Round the smaller share so that neither half's count can ever decrease.
        share = np.minimum(lower, upper) / np.maximum(lower + upper, 1)
        smaller_count = (emitted * share + 0.5).astype(np.int64)
        return np.where(lower <= upper, smaller_count, emitted - smaller_count)


Scheduler = RoundRobin | NestedRoundRobin


def build_proportional_scheduler(sizes: np.ndarray, cycle_tokens: int) -> Scheduler:
    """Build a scheduler that serves any number of queues in proportion to their sizes."""
    if len(sizes) > _MAX_FLAT_QUEUES:
        return NestedRoundRobin(sizes, cycle_tokens)
    return RoundRobin(sizes, sizes.astype(float), cycle_tokens)


def _row_slices(num_rows: int) -> list[slice]:
    """Split rows into batches to bound the size of arrays that have one column per queue."""
    return [
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, num_rows, _ROWS_PER_BATCH)
    ]
