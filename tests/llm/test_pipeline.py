"""The corpus pipeline's stages on small made-up documents, and the whole of it on the test tables."""

from __future__ import annotations

import random

import corpus_pipeline
from keelson.llm.encoding import encoder
from keelson.llm.jobs import tokenizer_file
from keelson.sources.tables import read_input


def test_stages_keep_good_documents_and_their_columns(spark, tmp_path):
    pick = random.Random(2)
    words = "the a of to and in is it that was for on are with as his they at be this have from or had by".split()
    words += [f"{a}{b}" for a in ("mar", "ton", "lis", "ber", "cal") for b in ("en", "ion", "ess", "ing", "ure", "ow")]

    def prose() -> str:
        return " ".join(" ".join(pick.choices(words, k=12)).capitalize() + "." for _ in range(15))

    item, texts = prose(), [prose() for _ in range(20)]
    # Made-up personal data, a benchmark passage, copies, and texts that are missing, empty or repeat one word.
    texts += [texts[0], texts[0], f"{prose()} {item} {prose()}", f"{prose()} Write to jane.roe@example.com. {prose()}", None, "", "spam " * 300]
    rows = [(k, text, "en", "web", len(text or "")) for k, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    *filters, (_, pack) = corpus_pipeline.STAGES
    kept = docs
    for _, function in filters:
        kept = function(spark, kept, str(tmp_path))
        assert kept.schema.names == docs.schema.names
    left = {row["doc_id"]: row for row in kept.collect()}
    assert kept.count() == len(left) and set(left) == {*range(20), 23}
    assert all(left[k]["text"] == texts[k] for k in range(20))
    assert "jane.roe@example.com" not in left[23]["text"] and left[23]["n_chars"] == len(left[23]["text"])

    encode = encoder(tokenizer_file("word_bpe_49k.json")).encode
    tokens = sum(len(ids) // 4 + 1 for ids in encode([row["text"] for row in left.values()]))
    assert sum(row["length"] for row in pack(spark, kept, str(tmp_path)).collect()) == tokens
    for _, function in corpus_pipeline.STAGES:
        assert function(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_pipeline_packs_the_documents_it_keeps(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001).collect()
    ids = {row["doc_id"] for row in packed}
    assert 0 < len(ids) < read_input(spark, sf0001, "documents").count()
    filled: dict[int, int] = {}
    for row in packed:
        filled[row["sequence_id"]] = filled.get(row["sequence_id"], 0) + row["length"]
    assert max(filled.values()) <= 2048
