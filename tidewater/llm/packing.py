"""Packing of pieces of text into sequences of a fixed number of tokens.

The pieces' lengths form a histogram with one count for each possible length.
Patterns of two or three lengths that fill a sequence are enumerated, and
non-negative least squares finds how often to repeat each so that together they
use up the histogram.  The repeats are rounded down, and what is left is packed
by best fit, longest first, alike pieces together.  The plan has a few thousand
rows at most, whatever the size of the corpus; the pieces take their places in
it by their number among the pieces of their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.numbering import numbered

#: Second lengths tried for each longest length of a three-piece pattern.
PARTNERS = 6


def filling_patterns(counts: np.ndarray, size: int) -> list[tuple[int, ...]]:
    """Patterns of one, two or three occurring lengths that sum to ``size``, longest length first.

    Three-piece patterns take, for each longest length, the partners whose
    scarcer length occurs most often.
    """
    patterns = [(size,)] if counts[size] else []
    for a in np.flatnonzero(counts[:size])[::-1]:
        a, rest = int(a), int(size - a)
        if rest <= a and counts[rest]:
            patterns.append((a, rest))
        b = np.arange(-(-rest // 2), min(a, rest - 1) + 1)
        common = np.minimum(counts[b], counts[rest - b])
        for k in np.argsort(-common, kind="stable")[:PARTNERS]:
            if common[k]:
                patterns.append((a, int(b[k]), int(rest - b[k])))
    return patterns


def repeats(patterns: list[tuple[int, ...]], counts: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """Non-negative repeats of the patterns whose lengths come closest to ``counts``, by coordinate descent."""
    left, found = counts.astype(float).tolist(), [0.0] * len(patterns)
    weight = [sum(p.count(n) for n in p) for p in patterns]
    for _ in range(sweeps):
        moved = 0.0
        for k, p in enumerate(patterns):
            step = max(sum(left[n] for n in p) / weight[k], -found[k])
            if step:
                found[k] += step
                moved = max(moved, abs(step))
                for n in p:
                    left[n] -= step
        if moved < 0.25:
            break
    return np.array(found)


@dataclass
class Plan:
    """Rows of places: pieces ``first``, ``first + 1``, ... of a length go to successive sequences at one offset."""

    size: int
    length: list[int] = field(default_factory=list)
    first: list[int] = field(default_factory=list)
    sequence: list[int] = field(default_factory=list)
    offset: list[int] = field(default_factory=list)
    sequences: int = 0

    def add(self, pattern: tuple[int, ...], times: int, used: np.ndarray) -> None:
        """Fill ``times`` new sequences with the pattern; ``used`` counts the pieces placed so far, by length."""
        offset = 0
        for n in pattern:
            self.length.append(n), self.first.append(int(used[n])), self.sequence.append(self.sequences), self.offset.append(offset)
            used[n] += times
            offset += n
        self.sequences += times


def best_fit(counts: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """(pattern, times) for all of ``counts``: longest pieces first, each into the fullest sequence that has room.

    Sequences with the same content are one group, which is split when only some of them take a piece.
    """
    by_room: dict[int, list[list]] = {}
    rooms = 0  # bit r is set while some sequence has room for exactly r tokens

    def put(room: int, pattern: tuple[int, ...], times: int) -> None:
        nonlocal rooms
        by_room.setdefault(room, []).append([pattern, times])
        rooms |= 1 << room

    for n in np.flatnonzero(counts)[::-1]:
        n, todo = int(n), int(counts[n])
        while todo:
            open_rooms = rooms >> n
            if not open_rooms:
                each = size // n
                if todo >= each:
                    put(size - each * n, (n,) * each, todo // each)
                if todo % each:
                    put(size - todo % each * n, (n,) * (todo % each), 1)
                break
            room = n + (open_rooms & -open_rooms).bit_length() - 1
            pattern, times = by_room[room][-1]
            taken = min(times, todo)
            if taken == times:
                by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
            else:
                by_room[room][-1][1] -= taken
            put(room - n, (*pattern, n), taken)
            todo -= taken
    return [(pattern, times) for groups in by_room.values() for pattern, times in groups]


def packing_plan(counts: np.ndarray, size: int) -> Plan:
    """Places for ``counts[n]`` pieces of each length ``n`` up to ``size``.

    Where long pieces abound, the patterns may use up the short ones that best
    fit would need, so plans that follow the fit only in part are drawn up as
    well, and the one with the fewest sequences is taken.
    """
    patterns = filling_patterns(counts, size)
    fitted = repeats(patterns, counts)
    plans = [partial_plan(counts, size, patterns, np.floor(share * fitted + 1e-6).astype(np.int64)) for share in (1.0, 0.9, 0.6, 0.3, 0.0)]
    return min(plans, key=lambda plan: plan.sequences)


def partial_plan(counts: np.ndarray, size: int, patterns: list[tuple[int, ...]], wanted: np.ndarray) -> Plan:
    """Repeat each pattern as often as wanted and possible, and pack what is left by best fit."""
    plan, used, left = Plan(size), np.zeros(size + 1, np.int64), counts.astype(np.int64).copy()
    for k in np.flatnonzero(wanted):
        pattern = patterns[k]
        times = int(min(wanted[k], *(left[n] // pattern.count(n) for n in pattern)))
        if times:
            plan.add(pattern, times, used)
            np.subtract.at(left, list(pattern), times)
    for pattern, times in best_fit(left, size):
        plan.add(pattern, times, used)
    return plan


def packed(pieces: DataFrame, size: int = 2048, length_col: str = "length", order_col: str = "id") -> DataFrame:
    """``pieces`` with their place: ``sequence_id`` and ``offset``, gapless from 0 within a sequence.

    The pieces are checkpointed first, so that every step sees the same rows;
    leave out columns that are not needed.  Lengths run from 1 to ``size``.
    """
    pieces = pieces.withColumn("_run", F.spark_partition_id()).checkpoint()
    counts = np.zeros(size + 1, np.int64)
    for n, times in pieces.groupBy(length_col).count().collect():
        counts[n] = times
    plan = packing_plan(counts, size)
    order = np.lexsort((plan.first, plan.length))
    length, first, sequence, offset = (np.array(x, np.int64)[order] for x in (plan.length, plan.first, plan.sequence, plan.offset))
    starts = (length << 40) + first

    @F.pandas_udf("sequence_id long, offset long")
    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for n, number in batches:
            at = np.searchsorted(starts, (n.to_numpy(np.int64) << 40) + number.to_numpy(np.int64), "right") - 1
            yield pd.DataFrame({"sequence_id": sequence[at] + number.to_numpy(np.int64) - first[at], "offset": offset[at]})

    ranked = numbered(pieces, length_col, "_run", order_col, "_number")
    columns = [c for c in pieces.columns if c != "_run"]
    return ranked.select(*columns, place(F.col(length_col), F.col("_number")).alias("_place")).select(*columns, "_place.*")
