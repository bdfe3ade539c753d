"""Benchmark decontamination: find passages of test items in training documents.

A Wu-Manber search for many word sequences at once. Every window of consecutive words
of a test item is a pattern. A table of two-word blocks says how far the search may move
on without missing a pattern, so most words of a clean document are never looked at.
Where a block may end a pattern's opening, the patterns hashed under that block are
compared with the document word by word.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.batches import add_columns

# Bytes to search for: letters and digits in lower case, every byte of other scripts;
# all other ASCII characters separate words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

# Test items searched for in one pass; more items take further passes.
ITEM_BYTES = 2 << 20

RESULT = "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"


def words(text: str | None) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters; none for null."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


class PatternSearch:
    """Word sequences to find, each with the items it belongs to."""

    BLOCK = 2

    def __init__(self, patterns: dict[tuple, set]):
        self.length = min(map(len, patterns))
        self.block = min(self.BLOCK, self.length)
        self.far = self.length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, list] = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(self.block, self.length + 1):
                block = pattern[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.far), self.length - end)
            self.buckets[pattern[self.length - self.block : self.length]].append((pattern, items))

    def search(self, text: list[bytes]):
        """Yield (start, end, items) of every occurrence."""
        shift, far, block = self.shift.get, self.far, self.block
        end, last = self.length, len(text)
        while end <= last:
            seen = tuple(text[end - block : end])
            move = shift(seen, far)
            if move == 0:
                start = end - self.length
                for pattern, items in self.buckets[seen]:
                    if tuple(text[start : start + len(pattern)]) == pattern:
                        yield start, start + len(pattern), items
                move = 1
            end += move


def item_patterns(items, window: int) -> list[dict[tuple, set]]:
    """Patterns of (item_id, text) pairs: whole windows, and shorter items apart.

    Short items are kept apart because the shortest pattern limits how far a search skips.
    """
    full, short = defaultdict(set), defaultdict(set)
    for item_id, text in items:
        own = tuple(words(text))
        for start in range(max(1, len(own) - window + 1) if own else 0):
            pattern = own[start : start + window]
            (full if len(pattern) == window else short)[pattern].add(item_id)
    return [patterns for patterns in (full, short) if patterns]


def find_test_items(docs: DataFrame, benchmark: DataFrame, window: int = 10, keep: list[str] | None = None) -> DataFrame:
    """Mark documents (text) that hold ``window`` consecutive words of a benchmark item.

    Adds n_words; n_hit, the words inside any occurrence; n_items and items_sha256, the
    number of items found and the hash of their ids, sorted as text and joined by
    commas; contaminated (n_hit > 0). An item with fewer words is searched for whole. A
    null or empty text has no words. Items without words or without an id are ignored;
    rows of one item_id count as one item.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // ITEM_BYTES + 1
    empty = "named_struct('hit', cast(array() as array<int>), 'items', cast(array() as array<string>))"
    found = docs.withColumn("_found", F.expr(empty)) if passes > 1 else docs
    for k in range(passes):
        some = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()  # ITEM_BYTES on average
        found = _one_pass(found, [tuple(x) for x in some], window, keep, k, passes)
    return found


def _one_pass(docs: DataFrame, items: list, window: int, keep: list[str] | None, k: int, passes: int) -> DataFrame:
    """Search for ``items``; all passes but the last hand on hit words and found items."""
    last = k == passes - 1

    def make():
        searches = [PatternSearch(patterns) for patterns in item_patterns(items, window)]

        def mark(texts, earlier=None):
            rows = []
            for row, text in enumerate(texts):
                own = words(text)
                hit, found = np.zeros(len(own), dtype=bool), set()
                if earlier:
                    hit[earlier[row]["hit"]] = True
                    found.update(earlier[row]["items"])
                for search in searches:
                    for start, end, ids in search.search(own):
                        hit[start:end] = True
                        found |= ids
                if last:
                    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
                    n_hit = int(hit.sum())
                    rows.append((len(own), n_hit, len(found), digest, n_hit > 0))
                else:
                    rows.append(({"hit": np.flatnonzero(hit).tolist(), "items": sorted(found)},))
            return list(zip(*rows))

        return mark

    inputs = ["text", "_found"] if passes > 1 else ["text"]
    if last:
        kept = [name for name in (docs.columns if keep is None else keep) if name != "_found"]
        return add_columns(docs, inputs, make, RESULT, kept)
    return add_columns(docs, inputs, make, "_found struct<hit: array<int>, items: array<string>>")
