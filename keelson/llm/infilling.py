"""Fill-in-the-middle training texts: a text is cut twice at line ends and its parts reordered.

A model that reads the rearranged parts learns to write the middle from what stands
before and after it. The cuts are found in a Fenwick tree over fixed blocks of the text:
it holds the line ends and code points of each block, a descent by doubling steps finds
the block of a cut in logarithmic time, and only that block is searched for the place.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.batches import add_columns

# What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Bytes in a block of the text.
BLOCK = 1024


class LineIndex:
    """Finds the end of any line of a UTF-8 text.

    A newline ends a line and belongs to it; text after the last newline is a line too.
    """

    def __init__(self, text: bytes, block: int = BLOCK):
        self.text, self.block, self.blocks = text, block, -(-len(text) // block)
        padded = np.zeros((self.blocks, block), np.uint8)
        padded.reshape(-1)[: len(text)] = np.frombuffer(text, np.uint8)
        own = np.stack([(padded == 10).sum(axis=1), ((padded & 0xC0) != 0x80).sum(axis=1)], axis=1)
        if text and not text.endswith(b"\n"):
            own[-1, 0] += 1
        before = np.concatenate([[[0, 0]], np.cumsum(own, axis=0)])
        self.lines = int(before[-1, 0])
        node = np.arange(self.blocks + 1)
        self.tree = (before - before[node - (node & -node)]).tolist()  # node k has the sums of the last k & -k blocks up to k

    def end_of(self, line: int) -> tuple[int, int]:
        """Bytes and code points in the first ``line`` lines."""
        if line == 0:
            return 0, 0
        passed = ends = points = 0
        step = 1 << self.blocks.bit_length()
        while step := step >> 1:
            node = passed + step
            if node <= self.blocks and ends + self.tree[node][0] < line:
                passed, ends, points = node, ends + self.tree[node][0], points + self.tree[node][1]
        start = at = passed * self.block
        for _ in range(line - ends):
            at = self.text.find(b"\n", at) + 1 or len(self.text)
        return at, points + sum(byte & 0xC0 != 0x80 for byte in self.text[start:at])


def infill(text: str, draws: list[int], rate: int) -> tuple[int, str, int | None, int | None, str]:
    """Lines, form, code points of prefix and middle, and the rearranged text.

    ``draws`` are four random integers: two for the cuts, one that leaves the text plain
    unless it falls under ``rate`` percent, and one for the order of the parts.
    """
    own = text.encode()
    index = LineIndex(own)
    if not text or draws[2] % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return index.lines, "plain", None, None, text
    (a, before), (b, until) = (index.end_of(line) for line in sorted(draw % (index.lines + 1) for draw in draws[:2]))
    prefix, middle, suffix = own[:a].decode(), own[a:b].decode(), own[b:].decode()
    if draws[3] % 100 < 50:
        form, out = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, out = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return index.lines, form, before, until - before, out


def infill_texts(docs: DataFrame, seed: str = "7", rate: int = 100, keep: list[str] | None = None) -> DataFrame:
    """Rearrange ``rate`` percent of the documents (doc_id, text), at places drawn from seed and doc_id.

    Adds n_lines, form, prefix_chars, middle_chars and infilled_text. The form is psm
    (prefix, suffix, middle) or spm (suffix first); texts that are empty, hold a mark
    already or were not drawn stay plain, with null prefix_chars and middle_chars. A null
    text counts as empty. Repeated rows get the same cuts, and so do rows with a null
    doc_id. An empty table stays empty. Columns of these names in ``docs`` give way.
    """

    def make():
        def compute(doc_ids, texts):
            rows = []
            for doc_id, text in zip(doc_ids, texts):
                digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
                rows.append(infill(text or "", [int(digest[k : k + 8], 16) for k in range(0, 32, 8)], rate))
            return list(zip(*rows))

        return compute

    schema = "n_lines bigint, form string, prefix_chars bigint, middle_chars bigint, infilled_text string"
    return add_columns(docs, ["doc_id", "text"], make, schema, keep)


def restored_text(infilled: Column, form: Column) -> Column:
    """The text as it was before it was rearranged."""

    def between(first: str, second: str) -> Column:
        return F.split_part(F.split_part(infilled, F.lit(first), F.lit(2)), F.lit(second), F.lit(1))

    middle = F.split_part(infilled, F.lit(MIDDLE), F.lit(2))
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(infilled)
    )
