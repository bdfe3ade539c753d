"""Best-fit packing of tokenized documents into fixed-length training sequences.

Documents longer than a sequence are cut into full pieces and a rest. The pieces are
range-sorted by length, longest first, and matched with gaps in synchronous rounds:
every piece of the round's length looks up its successor, the smallest gap that still
holds it; pieces that want the same gaps take them in rank order; the gaps shrink and
the next round begins. Pieces of one length and gaps of one size are interchangeable,
so a round works on runs of them. There are at most ``capacity`` lengths and gap sizes,
whatever the number of documents, so the rounds need memory for the runs alone while
ranking and placing the pieces themselves is spread over the cluster.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.batches import map_columns
from keelson.llm.encoding import encoder
from keelson.sources.tables import new_run_dir, stage

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of at most ``capacity`` ids of each document (doc_id, text).

    A document is its text's ids and then ``end_id``; a null or empty text gives the
    end id alone. ``ids_crc32`` is the checksum of the piece's little-endian uint32 ids.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        encode = encoder(tokenizer_path).encode
        for doc_ids, texts in batches:
            rows = []
            for doc_id, ids in zip(doc_ids, encode(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            yield list(zip(*rows))

    return map_columns(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), cut, PIECE_SCHEMA)


def best_fit_rounds(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``counts[length]`` pieces of each length; one round per length, longest first.

    Returns runs (first_rank, pieces, first_sequence, offset): the pieces ranked from
    ``first_rank`` on, counted over all pieces longest first, go to consecutive
    sequences at the same offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap size -> runs of sequences (first, how many)
    sizes: list[int] = []  # gap sizes in use, ascending
    runs, rank, sequences = [], 0, 0

    def leave(gap: int, first: int, many: int) -> None:
        if gap == 0:
            return
        if gap not in gaps:
            gaps[gap] = []
            insort(sizes, gap)
        gaps[gap].append((first, many))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):  # no gap holds these pieces: open only as many sequences as they fill
                many = -(-left // (capacity // length))
                leave(capacity, sequences, many)
                sequences += many
                continue
            gap = sizes[at]
            first, many = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
                sizes.pop(at)
            taken = min(left, many)
            if taken < many:
                leave(gap, first + taken, many - taken)
            runs.append((rank, taken, first, capacity - gap))
            leave(gap - length, first, taken)
            rank += taken
            left -= taken
    return np.array(runs, dtype=np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (PIECE_SCHEMA) of 1 to ``capacity`` ids.

    Sequences are gapless from offset 0. Ties in length are placed by doc_id and piece;
    repeated rows are separate pieces. An empty table stays empty.
    """
    spark = pieces.sparkSession
    run = new_run_dir(spark, "packing")
    pieces = stage(pieces, f"{run}/pieces")
    order = [F.desc("length"), F.asc("doc_id"), F.asc("piece")]
    ranked = stage(
        pieces.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()),
        f"{run}/ranked",
    )
    # A sorted partition holds a stretch of the order, so this has at most as many rows
    # as there are partitions and lengths together.
    stretch = (
        ranked.groupBy(F.shiftright("_at", 33).alias("part"), "length").agg(F.count("*").alias("n")).toPandas()
    )
    counts = stretch.groupby("length")["n"].sum()
    runs = best_fit_rounds({int(k): int(v) for k, v in counts.items()}, capacity)
    in_parts = stretch.groupby("part")["n"].sum().sort_index()
    before = pd.Series(in_parts.cumsum().to_numpy() - in_parts.to_numpy(), index=in_parts.index)

    def place(batches):
        for *piece, at in batches:
            at = np.array(at)
            rank = before.loc[at >> 33].to_numpy() + (at & ((1 << 33) - 1))
            run_of = np.searchsorted(runs[:, 0], rank, side="right") - 1
            yield [*piece, runs[run_of, 2] + rank - runs[run_of, 0], runs[run_of, 3]]

    return map_columns(ranked, place, f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint", rows=10_000)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack whole documents (doc_id, text) into sequences of at most ``capacity`` tokens.

    Other columns are ignored. See ``token_pieces`` and ``pack_pieces`` for the columns.
    """
    return pack_pieces(token_pieces(docs, tokenizer_path, capacity, end_id), capacity)
