"""Token-id files: documents as zstandard frames that share one trained dictionary.

A file set is a Parquet folder of blocks in ascending doc_id order. A block holds the
frames of consecutive documents one after another, the offset of each frame, their
token counts and the hash of the dictionary they need, so one short document is read
by decompressing its own frame only. The dictionary lies beside the blocks.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.batches import map_columns
from keelson.llm.encoding import encoder

BLOCK_SCHEMA = (
    "shard int, block int, first_doc bigint, last_doc bigint, start bigint, n_tokens bigint, dictionary string, "
    "doc_ids array<bigint>, counts array<bigint>, offsets array<bigint>, frames binary"
)
BLOCK_BYTES = 1 << 22

# Documents the dictionary is trained on, those with the smallest hashes of their ids,
# and the ids used of each. They decide how well frames compress, never what they hold.
SAMPLE_DOCS, SAMPLE_IDS = 1000, 2048


def train_dictionary(docs: DataFrame, tokenizer_path: str, size: int = 65_536) -> bytes:
    """A zstandard dictionary for serialized id arrays; empty when there is too little text."""
    import zstandard

    some = docs.select("doc_id").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS).collect()
    texts = docs.where(F.col("doc_id").isin([row["doc_id"] for row in some])).select("text").limit(SAMPLE_DOCS).collect()
    ids = [_narrow(x)[: 2 * SAMPLE_IDS] for x in encoder(tokenizer_path).encode([row["text"] for row in texts])]
    try:
        return zstandard.train_dictionary(size, [x for x in ids if x]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _narrow(ids: bytes) -> bytes:
    """Uint32 ids as uint16: the tokenizer has fewer than 65,536 ids."""
    return np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, level: int = 3
) -> None:
    """Write every document (doc_id, text) to ``path`` as its text's ids, then ``end_id``.

    A null or empty text is the end id alone. Null doc_ids come first; equal doc_ids
    follow one another in the order of their texts.
    """
    import zstandard

    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    if encoder(tokenizer_path).tokenizer.get_vocab_size() > 65_536:
        raise ValueError("token files hold 16-bit ids; this tokenizer has more")
    trained = train_dictionary(docs, tokenizer_path)
    name = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(name, bytearray(trained))], "dictionary string, content binary").coalesce(1).write.parquet(
        f"{path}/dictionary"
    )
    end = end_id.to_bytes(4, "little")

    def blocks(batches):
        shard = TaskContext.get().partitionId()
        trained_data = zstandard.ZstdCompressionDict(trained) if trained else None
        compress = zstandard.ZstdCompressor(level=level, dict_data=trained_data).compress
        encode = encoder(tokenizer_path).encode
        block, start, held = 0, 0, 0
        doc_ids, counts, frames = [], [], []

        def row() -> list:
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            own = (doc_ids[0], doc_ids[-1], start, sum(counts), name, doc_ids, counts, offsets, b"".join(frames))
            return [[value] for value in (shard, block, *own)]

        for ids, texts in batches:
            for doc_id, encoded in zip(ids, encode(texts)):
                if held >= BLOCK_BYTES or frames and doc_ids[-1] is None and doc_id is not None:
                    yield row()
                    block, start, held = block + 1, start + sum(counts), 0
                    doc_ids, counts, frames = [], [], []
                doc_ids.append(doc_id)
                counts.append(len(encoded) // 4 + 1)
                frames.append(compress(_narrow(encoded + end)))
                held += len(frames[-1])
        if frames:
            yield row()

    ordered = docs.repartitionByRange(F.asc("doc_id")).sortWithinPartitions("doc_id", "text")
    map_columns(ordered, blocks, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def _dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    return row["dictionary"], bytes(row["content"])


def _opener(name: str, trained: bytes):
    """A function from a block's dictionary name and a frame to the frame's uint16 ids."""
    import zstandard

    opened = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)

    def ids_of(dictionary: str, frame: bytes) -> np.ndarray:
        if dictionary != name:
            raise ValueError(f"block needs dictionary {dictionary}, found {name}")
        return np.frombuffer(opened.decompress(frame), "<u2")

    return ids_of


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a file set: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum covers the
    document's ids as little-endian uint32.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    by_shard = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))  # one row per written partition
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    by_shard = by_shard.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    name, trained = _dictionary(spark, path)

    def decode(batches):
        ids_of = _opener(name, trained)
        for columns in batches:
            for start, shard_start, dictionary, doc_ids, offsets, frames in zip(*columns):
                ids = [ids_of(dictionary, frames[a:b]).astype("<u4") for a, b in zip(offsets, offsets[1:])]
                counts = np.array([len(x) for x in ids])
                starts = shard_start + start + np.cumsum(counts) - counts
                yield [doc_ids, starts, counts, [zlib.crc32(x.tobytes()) for x in ids]]

    stored = blocks.join(F.broadcast(by_shard), "shard").select("start", "shard_start", "dictionary", "doc_ids", "offsets", "frames")
    return map_columns(stored, decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint", rows=1)


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[list[int]]:
    """The ids of the documents with this doc_id, touching only the frames that hold them."""
    found = spark.read.parquet(f"{path}/blocks").where(F.lit(doc_id).between(F.col("first_doc"), F.col("last_doc")))
    frames = found.select(
        "dictionary", "shard", "block", F.posexplode("doc_ids").alias("at", "doc"), "offsets", "frames"
    ).where(F.col("doc") == doc_id)
    start, stop = F.get("offsets", F.col("at")), F.get("offsets", F.col("at") + 1)
    frames = frames.select(
        "dictionary", "shard", "block", "at", F.substring("frames", start.cast("int") + 1, (stop - start).cast("int")).alias("frame")
    )
    ids_of = _opener(*_dictionary(spark, path))
    rows = frames.orderBy("shard", "block", "at").collect()
    return [ids_of(row["dictionary"], bytes(row["frame"])).tolist() for row in rows]
