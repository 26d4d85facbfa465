"""Finds stretches of text that repeat themselves, such as a phrase said ten times in a row.

A run is a stretch of words with a smallest period q (words q apart are equal), at
least `min_repeats` periods and `min_words` words long, that can't be extended on
either side with the same period.

Every run holds a Lyndon word, a word smaller than all its rotations, that is also
the longest Lyndon word starting where it does, in the usual order of words or in the
reversed one. So each position gives two candidates, and each candidate is extended in
both directions by the longest common extension (LCE) of two positions. A suffix tree
of the text, built by Ukkonen's algorithm, and one of its reversal answer that in
constant time: the LCE of two positions is the depth of their leaves' lowest common
ancestor, which is the least depth met between the two leaves on a tour of the tree.

Most text can't hold a run at all. In a run every window of five words occurs at
least twice, so only stretches covered by such windows get trees.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.llm.frames import free_name, send_short_batches
from loanstar.llm.words import in_slices, scramble, split_words

_END = -1


class SuffixTree:
    """Ukkonen's suffix tree of a list of numbers from 0, with an end mark smaller than all of them."""

    def __init__(self, text: list[int]):
        self.text = text = [*text, _END]
        n = len(text)
        # Node 0 is the root. A node's incoming edge is text[start:end]; leaves end where the text does.
        start, end, link, children = [0], [0], [0], [{}]
        node, edge, length, pending = 0, 0, 0, 0
        for i, symbol in enumerate(text):
            pending += 1
            last = 0
            while pending:
                if not length:
                    edge = i
                below = children[node].get(text[edge])
                if below is None:
                    children[node][text[edge]] = len(start)
                    start.append(i), end.append(n), link.append(0), children.append(None)
                    if last:
                        link[last] = node
                        last = 0
                else:
                    size = min(end[below], i + 1) - start[below]
                    if length >= size:
                        node, edge, length = below, edge + size, length - size
                        continue
                    middle = start[below] + length
                    if text[middle] == symbol:
                        length += 1
                        if last:
                            link[last] = node
                        break
                    # The edge splits: a new node in the middle takes a new leaf and what is left of the edge.
                    new = len(start)
                    start.append(start[below]), end.append(middle), link.append(0)
                    children.append({text[middle]: below, symbol: new + 1})
                    start.append(i), end.append(n), link.append(0), children.append(None)
                    children[node][text[edge]] = new
                    start[below] = middle
                    if last:
                        link[last] = new
                    last = new
                pending -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - pending + 1
        self.start, self.end, self.children = start, end, children

    def tour(self, falling: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in the order of their leaves, and the depth of the ancestor that each shares with the one before.

        `falling` visits greater symbols first; the end mark always comes first.
        """
        n, order, shared = len(self.text), [], []
        stack, low = [(0, 0)], 0
        # low is the least depth passed since the last leaf: where the tour turned around.
        while stack:
            node, depth = stack.pop()
            low = min(low, depth)
            below = self.children[node]
            depth += self.end[node] - self.start[node]
            if below is None:
                order.append(n - depth)
                shared.append(low)
                low = depth
                continue
            symbols = sorted(below, reverse=not falling)
            if falling and _END in below:
                symbols.remove(_END)
                symbols.append(_END)
            stack += [(below[s], depth) for s in symbols]
        return np.array(order), np.array(shared)


class CommonExtension:
    """The number of equal words from two positions on, for many pairs of positions at once."""

    def __init__(self, order: np.ndarray, shared: np.ndarray):
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        # levels[k][i] is the least of shared[i : i + 2**k].
        self.levels = [shared.astype(np.int32)]
        while 2 ** len(self.levels) <= len(shared):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For a != b."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self.levels[k][low[own]], self.levels[k][high[own] - 2**k])
        return found


def _next_smaller(rank: list[int]) -> list[int]:
    """For each position the next one whose suffix is smaller: there its longest Lyndon word ends."""
    ends, stack = [len(rank)] * len(rank), []
    for i, own in enumerate(rank):
        while stack and rank[stack[-1]] > own:
            ends[stack.pop()] = i
        stack.append(i)
    return ends


def runs_of(codes: np.ndarray, min_words: int = 6, min_repeats: int = 4) -> np.ndarray:
    """Runs in a list of word numbers, as rows (start, length, period) by start, then period."""
    text = codes.tolist()
    n = len(text)
    tree = SuffixTree(text)
    rising = tree.tour()
    forward = CommonExtension(*rising)
    backward = CommonExtension(*SuffixTree(text[::-1]).tour())
    found = []
    for order in (rising[0], tree.tour(falling=True)[0]):
        rank = np.empty(n + 1, np.int64)
        rank[order] = np.arange(n + 1)
        first, second = np.arange(n), np.array(_next_smaller(rank.tolist())[:n])
        inside = second < n
        first, second = first[inside], second[inside]
        period = second - first
        stop = second + forward(first, second)
        # In the reversed text, position n stands before the first word and shares nothing with any other.
        start = first - backward(n - first, n - second)
        keep = stop - start >= np.maximum(min_words, min_repeats * period)
        found.append(np.stack([start, period, stop - start], axis=1)[keep])
    return np.unique(np.concatenate(found), axis=0)[:, [0, 2, 1]]


def repeated_stretches(bounds: np.ndarray, codes: np.ndarray, size: int) -> np.ndarray:
    """Stretches covered by windows of `size` words that their text holds twice or more.

    Text i has codes[bounds[i]:bounds[i + 1]]. Returns rows (first, end) of places in
    codes; no stretch crosses from one text to the next.
    """
    n = len(codes) - size + 1
    if n < 2:
        return np.zeros((0, 2), np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.flatnonzero(text[:n] == text[size - 1 :])
    # Unequal windows with equal hashes only let a stretch through that holds no run.
    hashes = text[starts].astype(np.uint64)
    for i in range(size):
        hashes = scramble(hashes * np.uint64(31) + codes[starts + i].astype(np.uint64))
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    twice = np.zeros(len(starts), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, starts[twice], 1)
    np.add.at(change, starts[twice] + size, -1)
    covered = np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]]).astype(np.int8)
    # Texts that touch are told apart by their bounds.
    edges = np.diff(covered)
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(codes))]
    cuts = cuts[(covered[cuts] > 0) & (covered[cuts + 1] > 0)]
    return np.stack([np.sort(np.concatenate([np.flatnonzero(edges > 0), np.unique(cuts)])), np.sort(np.concatenate([np.flatnonzero(edges < 0), np.unique(cuts)]))], axis=1)


def find_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """`docs` with a last column repeats: the runs in each whole text, and the text without them.

    repeats.runs lists (start, length, period), counted in words from 0, by start, then
    period. repeats.collapsed has the words that aren't in a run after its first
    period, joined by one space. A null or empty text has no runs and an empty text.
    Repeated rows stay, and a column already named repeats is kept: the new one then
    ends in underscores. A run takes about 500 bytes of memory a word in its task.
    """
    if min_repeats < 2 or min_words < 2:
        raise ValueError("a run has at least two words and two periods")
    send_short_batches(docs.sparkSession)
    # Every window of this size in a run has an equal one a period further on or back.
    window = min(max(min_words, min_repeats * q) - 2 * q + 1 for q in range(1, min_words + 1))

    @in_slices
    def repeats(texts: pa.Array) -> pa.Array:
        words = split_words(texts, lower=False)
        dropped = np.zeros(len(words.codes) + 1, np.int64)
        found = [np.zeros((0, 4), np.int64)]
        for first, end in repeated_stretches(words.bounds, words.codes, window).tolist():
            if end - first >= min_words:
                runs = runs_of(words.codes[first:end], min_words, min_repeats)
                text = np.searchsorted(words.bounds, first, "right") - 1
                places = runs[:, 0] + first
                np.add.at(dropped, places + runs[:, 2], 1)
                np.add.at(dropped, places + runs[:, 1], -1)
                found.append(np.column_stack([np.full(len(runs), text), places - words.bounds[text], runs[:, 1:]]))
        rows = np.concatenate(found)
        runs = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
        of_text = pa.array(np.searchsorted(rows[:, 0], np.arange(len(texts) + 1)), pa.int32())
        kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
        left = words.vocabulary.take(pa.array(words.codes[kept]))
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(kept, words.bounds), pa.int32()), left.cast(pa.string()))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(of_text, runs), pc.binary_join(lists, " ")], ["runs", "collapsed"])

    kind = "runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"
    return docs.withColumn(free_name(docs, "repeats"), F.arrow_udf(repeats, kind)("text"))
