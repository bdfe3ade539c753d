"""Repeated passages: remove text that an earlier document already has.

A window is a fixed number of consecutive words. Consecutive windows that share their
minimiser (the smallest hash of the word pairs in them) travel as one packed string to
the bucket of that minimiser. Equal windows have equal minimisers, so a bucket holds all
copies of its windows, and sorting them there finds the exact first document of each.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.batches import add_columns, map_columns

# Word pairs are hashed to choose minimisers; any hash of the words will do.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)

# Packed text a task gathers before it sends it, and buckets per shuffle partition.
HELD_BYTES, BUCKETS = 48 << 20, 4


def runs(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """First windows of the runs that share a minimiser, and those minimisers."""
    own = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    pairs = (own[:-1] * MIX[0] + own[1:]) * MIX[1]
    pairs ^= pairs >> np.uint64(29)
    smallest = np.lib.stride_tricks.sliding_window_view(pairs, window - 1).min(axis=1)
    first = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    return first, smallest[first]


class Parcel:
    """Packed strings for one bucket, each once, and the places where they occur."""

    def __init__(self):
        self.strings: dict[bytes, int] = {}
        self.places: list[tuple[int, int, int, int]] = []  # string, doc_id, checksum, first word

    def add(self, string: bytes, doc_id: int, checksum: int, start: int) -> None:
        self.places.append((self.strings.setdefault(string, len(self.strings)), doc_id, checksum, start))

    def pack(self) -> bytes:
        import zstandard

        columns = [np.diff(column, prepend=0).tobytes() for column in np.array(self.places, dtype="<i8").T]
        compress = zstandard.ZstdCompressor(level=3).compress
        parts = [compress(part) for part in (b"\n".join(self.strings), *columns)]
        return np.array([len(part) for part in parts], dtype="<i8").tobytes() + b"".join(parts)


def open_parcels(parcels: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The distinct strings of one bucket, and a (string, doc_id, checksum, first word) row for each place."""
    import zstandard

    open_part = zstandard.ZstdDecompressor().decompress
    known: dict[bytes, int] = {}
    places = []
    for packed in parcels:
        sizes = np.frombuffer(packed[:40], "<i8")
        ends = np.cumsum(sizes) + 40
        strings, *columns = [open_part(packed[end - size : end]) for size, end in zip(sizes, ends)]
        numbers = np.array([known.setdefault(string, len(known)) for string in strings.split(b"\n")])
        columns = np.stack([np.cumsum(np.frombuffer(column, "<i8")) for column in columns], axis=1)
        columns[:, 0] = numbers[columns[:, 0]]
        places.append(columns)
    return list(known), np.concatenate(places)


def sort_windows(ids: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of ``starts`` that puts equal windows side by side, and where a new window begins in it."""
    hashes = np.zeros(len(starts), dtype=np.uint64)
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * MIX[0]
    mixed ^= mixed >> np.uint64(31)
    for k in range(window):
        hashes = hashes * MIX[1] + mixed[starts + k]
    order = np.argsort(hashes)
    for exact in (False, True):
        if exact:  # two different windows have one hash: order by the words themselves
            order = np.lexsort([ids[starts + k] for k in range(window)])
        at = starts[order]
        differs = np.zeros(len(at), dtype=bool)
        for k in range(window):
            differs[1:] |= ids[at[1:] + k] != ids[at[:-1] + k]
        if not (differs[1:] & (hashes[order][1:] == hashes[order][:-1])).any():
            break
    differs[0] = True
    return order, np.flatnonzero(differs)


def repeats(parcels: list[bytes], window: int) -> list:
    """Columns doc_id, checksum, start, end of the word ranges that start in a smaller doc_id too."""
    strings, places = open_parcels(parcels)
    which, doc_ids, checksums, starts = places.T
    first_doc = np.full(len(strings), np.iinfo(np.int64).max)
    np.minimum.at(first_doc, which, doc_ids)

    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(word, len(known)) for word in b" ".join(strings).split(b" ")])
    sizes = np.array([string.count(b" ") for string in strings]) + 2 - window  # windows of each string
    of = np.repeat(np.arange(len(strings)), sizes)
    begins = np.cumsum(sizes) - sizes
    order, new = sort_windows(ids, np.arange(len(of)) + of * (window - 1), window)
    first = np.empty(len(of), dtype=np.int64)
    first[order] = np.repeat(np.minimum.reduceat(first_doc[of[order]], new), np.diff(np.append(new, len(of))))

    smallest, largest = np.minimum.reduceat(first, begins), np.maximum.reduceat(first, begins)
    whole = largest[which] < doc_ids
    out = [doc_ids[whole], checksums[whole], starts[whole], starts[whole] + sizes[which[whole]] - 1 + window]
    rest = []
    for string, doc_id, checksum, start in places[~whole & (smallest[which] < doc_ids)].tolist():
        repeated = first[begins[string] : begins[string] + sizes[string]] < doc_id
        edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated, [0]]))).tolist()
        rest += [(doc_id, checksum, start + a, start + b - 1 + window) for a, b in zip(edges[::2], edges[1::2])]
    return [np.concatenate([x, y]) for x, y in zip(out, np.array(rest, dtype=np.int64).reshape(-1, 4).T)]


def repeated_ranges(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, checksum, start, end) of repeated words of docs (doc_id, checksum, text)."""
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = BUCKETS * tasks

    def send(batches):
        held, parcels = 0, {}
        for doc_ids, checksums, texts in batches:
            for doc_id, checksum, text in zip(doc_ids, checksums, texts):
                words = text.encode().split()
                if len(words) < window:
                    continue
                joined = b" ".join(words)
                at = np.cumsum([0, *[len(word) + 1 for word in words]])
                first, smallest = runs(words, window)
                last = np.append(first[1:], len(words) - window + 1) + window - 1
                to = (smallest % np.uint64(buckets)).tolist()
                for bucket, start, a, b in zip(to, first.tolist(), at[first].tolist(), at[last].tolist()):
                    if bucket not in parcels:
                        parcels[bucket] = Parcel()
                    parcels[bucket].add(joined[a : b - 1], doc_id, checksum, start)
                    held += b - a
            if held > HELD_BYTES:
                yield from ([[bucket], [parcel.pack()]] for bucket, parcel in parcels.items())
                held, parcels = 0, {}
        yield from ([[bucket], [parcel.pack()]] for bucket, parcel in parcels.items())

    def find(batches):
        of, parcels = None, []
        for (bucket,), (packed,) in batches:
            if parcels and bucket != of:
                yield repeats(parcels, window)
                parcels = []
            of = bucket
            parcels.append(packed)
        if parcels:
            yield repeats(parcels, window)

    sent = map_columns(docs.dropna(), send, "bucket int, packed binary")
    sent = sent.repartition(tasks, "bucket").sortWithinPartitions("bucket")
    return map_columns(sent, find, "doc_id bigint, checksum bigint, start int, end int", rows=1)


def remove_repeats(docs: DataFrame, window: int = 13, keep: list[str] | None = None) -> DataFrame:
    """Remove every word inside a window that also starts in a document of smaller doc_id.

    Words of docs (doc_id, text) are runs of non-white-space. Adds n_words, n_removed and
    kept_text, the other words joined by single spaces. Windows are judged on the input,
    so a text may lose words to a document that loses them itself. Null texts have no
    words; documents with a null doc_id stay whole and take nothing from others.
    """
    docs = docs.withColumn("_sum", F.crc32(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")))
    ranges = repeated_ranges(docs.select(F.col("doc_id").cast("bigint"), F.col("_sum").alias("checksum"), "text"), window)
    ranges = ranges.groupBy(F.col("doc_id").alias("_doc"), F.col("checksum").alias("_of")).agg(
        F.collect_list("start").alias("_starts"), F.collect_list("end").alias("_ends")
    )
    joined = docs.join(ranges, (F.col("doc_id") == F.col("_doc")) & (F.col("_sum") == F.col("_of")), "left")

    def make():
        def cut(texts, starts, ends):
            rows = []
            for text, own_starts, own_ends in zip(texts, starts, ends):
                words = text.encode().split() if text else []
                kept = words
                if own_starts:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(change, own_starts, 1)
                    np.add.at(change, own_ends, -1)
                    kept = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            return list(zip(*rows))

        return cut

    names = docs.columns[:-1] if keep is None else keep
    return add_columns(joined, ["text", "_starts", "_ends"], make, "n_words bigint, n_removed bigint, kept_text string", names)
