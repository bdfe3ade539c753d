"""Passages that repeat themselves: maximal runs of a period within one text.

A run is a stretch of words in which each word equals the one a period before it, and
which no neighbouring word continues. Every run contains a Lyndon root, the longest
Lyndon word from some place on under the order of words or its reverse, so there are at
most two candidates for each word. How far a candidate's period reaches to both sides is
the longest common extension of two places: the depth of their lowest common ancestor in
the suffix tree of the text, or of the reversed text for the left side. The trees are
built by Ukkonen's method, and an Euler tour with a table of range minima answers each
question in constant time. Time and memory grow in proportion to the text (the table
with another logarithm).
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from keelson.llm.batches import add_columns


def suffix_tree(own: list[int]) -> tuple[dict[int, int], list[int], list[int], list[int]]:
    """Ukkonen's suffix tree of positive numbers that end in a single 0.

    Returns the children by ``node * width + first number`` (width: the greatest number
    plus one), each node's edge as begin and end, and the suffix that a leaf stands for
    (-1 for inner nodes). Node 0 is the root.
    """
    width, n = max(own) + 1, len(own)
    child: dict[int, int] = {}
    begin, end, link, suffix = [0], [0], [0], [-1]
    node = edge = length = left = leaves = 0

    def add(first: int, last: int, of: int) -> int:
        begin.append(first)
        end.append(last)
        link.append(0)
        suffix.append(of)
        return len(begin) - 1

    for at, number in enumerate(own):
        left += 1
        split = 0  # the inner node made last, whose suffix link is still open
        while left:
            if not length:
                edge = at
            key = node * width + own[edge]
            below = child.get(key)
            if below is None:
                child[key] = add(at, n, leaves)
                leaves += 1
                link[split] = node
                split = 0
            else:
                reach = (end[below] if suffix[below] < 0 else at + 1) - begin[below]
                if length >= reach:
                    node, edge, length = below, edge + reach, length - reach
                    continue
                if own[begin[below] + length] == number:
                    length += 1
                    link[split] = node
                    break
                made = add(begin[below], begin[below] + length, -1)
                child[key] = made
                child[made * width + number] = add(at, n, leaves)
                leaves += 1
                begin[below] += length
                child[made * width + own[begin[below]]] = below
                link[split] = made
                split = made
            left -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - left + 1
        link[0] = 0
    return child, begin, end, suffix


class Extensions:
    """Longest common extensions between places of a sequence of positive numbers."""

    def __init__(self, own: list[int]):
        own = [*own, 0]
        child, begin, end, suffix = suffix_tree(own)
        width = max(own) + 1
        keys = np.fromiter(child, np.int64, len(child))
        below = np.fromiter(child.values(), np.int64, len(child))[np.argsort(keys)].tolist()
        keys.sort()
        first = np.searchsorted(keys, np.arange(len(begin) + 1) * width).tolist()
        # The tour notes the leaves in order and, between two of them, the depth of the
        # shallowest node it passes: their lowest common ancestor.
        order, shallowest = [], []
        turned = 0
        open_nodes = [(0, 0)]
        while open_nodes:
            node, above = open_nodes.pop()
            if turned is None:
                turned = above
            if suffix[node] >= 0:
                order.append(suffix[node])
                shallowest.append(turned)
                turned = None
            else:
                depth = above + end[node] - begin[node]
                open_nodes += [(other, depth) for other in reversed(below[first[node] : first[node + 1]])]
        self.rank = np.empty(len(own), np.int64)
        self.rank[order] = np.arange(len(own))
        self.minima = [np.array(shallowest, np.int32)]
        while len(self.minima[-1]) > (half := 1 << len(self.minima) - 1):
            self.minima.append(np.minimum(self.minima[-1][:-half], self.minima[-1][half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers agree from each place of ``a`` and the different place of ``b`` on."""
        one, two = self.rank[a], self.rank[b]
        low, high = np.minimum(one, two) + 1, np.maximum(one, two) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            out[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
        return out


def _next_smaller(rank: list[int]) -> list[int]:
    """For each place the next one of smaller rank; the length if there is none."""
    found, waiting = [len(rank)] * len(rank), []
    for at, own in enumerate(rank):
        while waiting and rank[waiting[-1]] > own:
            found[waiting.pop()] = at
        waiting.append(at)
    return found


def _runs_of_stretch(own: list[int], repeats: int, shortest: int) -> np.ndarray:
    n = len(own)
    ahead, back = Extensions(own), Extensions(own[::-1])
    places, periods = [], []
    for rank in (ahead.rank, -ahead.rank):  # the order of words, and its reverse
        periods.append(np.array(_next_smaller(rank.tolist())[:n]) - np.arange(n))
        places.append(np.arange(n))
    place, period = np.concatenate(places), np.concatenate(periods)
    fits = (place + period < n) & (period * repeats <= n)
    place, period = place[fits], period[fits]
    start = place - back.common(n - place, n - place - period)
    length = place + period + ahead.common(place, place + period) - start
    long = length >= np.maximum(shortest, repeats * period)
    return np.unique(np.stack([start[long], length[long], period[long]], axis=1), axis=0)


def periodic_runs(words: list[bytes], repeats: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) of at least ``shortest`` words and ``repeats`` periods, by start and period.

    Three words in a row within a run come back a period later, so only stretches whose
    word triples all occur often enough in the text are searched.
    """
    shortest = max(shortest, repeats)
    if len(words) < shortest:
        return []
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = lambda: len(numbers) + 1
    own = np.array([numbers[word] for word in words], np.int64)
    stretches, least = [(0, len(own))], min(repeats - 1, shortest - 2)
    if least > 1:
        pairs = np.unique(own[:-1] * (len(numbers) + 1) + own[1:], return_inverse=True)[1]
        triples = np.unique(pairs[:-1] * (len(numbers) + 1) + own[2:], return_inverse=True)[1]
        often = np.bincount(triples)[triples] >= least
        borders = np.flatnonzero(np.diff(np.concatenate([[False], often, [False]]))).tolist()
        stretches = [(first, last + 2) for first, last in zip(borders[::2], borders[1::2])]
    found = []
    for first, last in stretches:
        if last - first >= shortest:
            stretch = np.unique(own[first:last], return_inverse=True)[1] + 1
            own_runs = _runs_of_stretch(stretch.tolist(), repeats, shortest).tolist()
            found += [(first + start, length, period) for start, length, period in own_runs]
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if runs:
        dropped = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        words = [word for word, gone in zip(words, np.cumsum(dropped).tolist()) if not gone]
    return b" ".join(words)


def find_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6, keep: list[str] | None = None) -> DataFrame:
    """Add the periodic runs of each document's text, and the text with every run cut to one period.

    Adds runs, an array of (start, length, period) in words by start and period, and
    collapsed_text: the words outside runs and in the first period of each run they lie
    in, joined by single blanks. Words are runs of characters other than ASCII white
    space. A null or empty text has no runs and collapses to empty text. Repeated rows
    get equal results, and an empty table stays empty. Columns of these names in ``docs``
    give way.
    """

    def make():
        def compute(texts):
            runs, collapsed = [], []
            for text in texts:
                words = text.encode().split() if text else []
                own = periodic_runs(words, repeats, shortest)
                runs.append([{"start": start, "length": length, "period": period} for start, length, period in own])
                collapsed.append(_collapsed(words, own).decode())
            return [runs, collapsed]

        return compute

    schema = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed_text string"
    return add_columns(docs, ["text"], make, schema, keep)
