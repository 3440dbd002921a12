"""Packing of tokenized documents into windows of fixed size, by least squares.

Most windows are filled by few pieces.  All combinations of up to three lengths
that fill a window exactly are enumerated, and non-negative least squares finds
how often to repeat each so that together they use up the histogram of lengths.
The counts are rounded, and the few pieces left over are packed greedily.  What
fits nowhere is laid end to end and cut at the window's edge, so that only the
last window has room left.

The histogram has one entry per length, so the plan's size depends on the
window, not on the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.ranks import RANK_BITS, rank_by_length
from stratum.session import new_run_folder


def exact_fillings(histogram: np.ndarray, window: int) -> np.ndarray:
    """Three rows of lengths that add up to ``window``, for all lengths in the histogram.

    Lengths fall from row to row; the last is 0 where two pieces fill the window.
    """
    sizes = np.flatnonzero(histogram)
    first, second = (x.ravel() for x in np.meshgrid(sizes, sizes, indexing="ij"))
    third = window - first - second
    fits = (first >= second) & (second >= third) & (third >= 0)
    first, second, third = first[fits], second[fits], third[fits]
    there = (third == 0) | (histogram[third] > 0)
    return np.stack([first[there], second[there], third[there]])


def repeat_counts(fillings: np.ndarray, histogram: np.ndarray, steps: int = 500) -> np.ndarray:
    """How often to use each filling: non-negative least squares against the histogram.

    Projected gradient steps with momentum, which starts anew when it leads
    uphill.  Length 0 stands for no piece and has no weight.
    """

    def used(times: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(row, times, minlength=histogram.size) for row in fillings)
        total[0] = 0
        return total

    def gradient(rest: np.ndarray) -> np.ndarray:
        return rest[fillings].sum(axis=0)

    steepest = np.ones(fillings.shape[1])
    for _ in range(20):
        steepest = gradient(used(steepest))
        bound = np.linalg.norm(steepest)
        steepest /= bound
    times = ahead = np.zeros(fillings.shape[1])
    speed = 1.0
    for _ in range(steps):
        after = np.maximum(0, ahead - gradient(used(ahead) - histogram) / (1.02 * bound))
        uphill = ((ahead - after) * (after - times)).sum() > 0
        faster = 1.0 if uphill else (1 + (1 + 4 * speed**2) ** 0.5) / 2
        ahead = after if uphill else after + (speed - 1) / faster * (after - times)
        times, speed = after, faster
    return times


def fill_greedily(left: np.ndarray, window: int) -> list[int]:
    """Lengths for one window, the longest first, closed by one or two that fit exactly if there are any.

    ``left`` counts the pieces of each length; index 0 must hold 1.
    """
    left, room, chosen = left.copy(), window, []
    while room:
        fits = np.flatnonzero(left[1 : room + 1]) + 1
        if not fits.size:
            break
        closing = fits[left[room - fits] > (2 * fits == room)]
        chosen.append(int((closing if closing.size else fits)[-1]))
        left[chosen[-1]] -= 1
        room -= chosen[-1]
    return chosen


def plan_windows(histogram: dict[int, int], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places for all pieces, as (first, position, step), each sorted by ``first``.

    ``first`` holds a length and a rank.  That piece begins at ``position``
    tokens from the start of the first window, and each later rank ``step`` tokens
    further on: a whole window for fillings, its own length for pieces laid end to end.
    """
    left = np.zeros(window + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    taken, entries, windows = np.zeros_like(left), [], 0

    def repeat(lengths: list[int], times: int) -> None:
        nonlocal windows
        position = windows * window
        for length in lengths:
            entries.append((length << RANK_BITS | int(taken[length]), position, window))
            taken[length] += times
            left[length] -= times
            position += length
        windows += times

    def most(lengths: list[int]) -> int:
        return min(int(left[length]) // lengths.count(length) for length in lengths)

    if left[window]:
        repeat([window], int(left[window]))
    fillings = exact_fillings(left, window)
    if fillings.size:
        #: Rounding the running sum keeps the total of neighbouring fillings.
        whole = np.floor(np.cumsum(repeat_counts(fillings, left.astype(float))) + 0.5).astype(np.int64)
        times = np.diff(whole, prepend=0)
        for n in np.argsort(-times, kind="stable")[: np.count_nonzero(times)]:
            lengths = [int(length) for length in fillings[:, n] if length]
            if count := min(int(times[n]), most(lengths)):
                repeat(lengths, count)

    unfit = []
    left[0] = 1
    while left[1:].any():
        lengths = fill_greedily(left, window)
        if sum(lengths) == window:
            repeat(lengths, most(lengths))
        else:
            unfit.append((lengths[0], int(left[lengths[0]])))
            left[lengths[0]] = 0
    position = windows * window
    for length, n in unfit:
        entries.append((length << RANK_BITS | int(taken[length]), position, length))
        position += length * n
    return tuple(np.array(sorted(entries), np.int64).reshape(-1, 3).T)


def pack_windows(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """All pieces with ``sequence_id`` and ``offset``, in windows without gaps.

    ``pieces`` has (start, length, ids) and any other columns: ``length`` tokens,
    1 to ``window``, as little-endian unsigned 32-bit numbers in ``ids``, from the
    document's token ``start`` on.  A piece that fits no window is cut in two, and
    both parts keep its other columns.  Only the last window may stay partly empty.

    Repeated rows are packed one by one.  No pieces give no rows.  Input columns
    named sequence_id or offset are replaced.
    """
    spark = pieces.sparkSession
    folder = new_run_folder(spark, "pieces")
    pieces.drop("sequence_id", "offset").write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)
    histogram = {length: n for length, n in pieces.groupBy("length").count().collect()}
    firsts, positions, steps = plan_windows(histogram, window)

    @F.arrow_udf("long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        key = length.to_numpy().astype(np.int64) << RANK_BITS | rank.to_numpy()
        at = np.searchsorted(firsts, key, side="right") - 1
        return pa.array(positions[at] + (key - firsts[at]) * steps[at])

    position, length = F.col("position"), F.col("row.length")
    room = window - position % window

    def part(skipped: Column | int, size: Column) -> Column:
        changed = {
            "start": F.col("row.start") + skipped,
            "length": size,
            "ids": F.substring("row.ids", F.lit(4 * skipped + 1).cast("int"), (4 * size).cast("int")),
        }
        kept = [changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in pieces.columns]
        begin = position + skipped
        return F.struct(*kept, ((begin - begin % window) / window).cast("long").alias("sequence_id"), (begin % window).alias("offset"))

    parts = F.when(length <= room, F.array(part(0, length))).otherwise(F.array(part(0, room), part(room, length - room)))
    placed = rank_by_length(pieces, histogram).select("row", place("length", "rank").alias("position"))
    return placed.select(F.inline(parts))
