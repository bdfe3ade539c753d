"""Exact duplicates, periodic runs and infilling against plain recomputations on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import exact, infilling, periodic
from keelson.llm.jobs import runs_report

WORD = "[^\x20\x09-\x0d]+"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents with copies, repeated rows, missing parts and columns named like the results."""
    pick = random.Random(11)
    words = ["a", "b", "Über", "c\u00a0d", "x,", "Ω"]
    made = []
    for k in range(80):
        own = pick.choices(words[: pick.randint(1, 6)], k=pick.randint(1, 90))
        text = "".join(word + pick.choice([" ", "  ", "\n", "\t\n", " \r\n"]) for word in own)
        made += [(k, text), (200 - k, re.sub("\\s*\n\\s*", " \n", text))] if k % 3 else [(k, text)]
    made += [(300, None), (301, ""), (302, "\n"), (303, " "), (304, "has <P> in it\nand more"), (305, "one line"), (305, "one line")]
    made += [(306, "é\n" * 5000 + "end"), (None, "one line"), (None, "only without id"), (None, None)]
    return [(k, text, "given", "given") for k, text in made]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, Kept string, `a.runs` string")


def test_one_row_of_equal_texts_stays(docs, rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(doc_id)
    expected = {sha(text): (min((k for k in ids if k is not None), default=None), len(ids)) for text, ids in groups.items()}
    found = exact.exact_duplicates(docs)
    assert found.columns == ["doc_id", "text", "a.runs", "keep_id", "group_size", "kept", "text_sha256"]
    found = found.collect()
    assert len(found) == len(rows)
    for row in found:
        assert row["text_sha256"] == sha(re.sub("[\x20\x09-\x0d]+", " ", row["text"] or ""))
        assert (row["keep_id"], row["group_size"]) == expected[row["text_sha256"]]
        assert not row["kept"] or row["doc_id"] == row["keep_id"]
    assert sorted(row["text_sha256"] for row in found if row["kept"]) == sorted(expected)
    assert exact.exact_duplicates(docs.limit(0)).count() == 0


def test_perfect_hash_gives_each_digest_a_slot():
    digests = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4), dtype=np.uint64)
    levels, bits, slots = exact.perfect_hash(digests)
    assert sorted(slots) == list(range(5000)) and (exact.slots_of(digests, levels, bits) == slots).all()
    assert exact.slots_of(digests[:3], *exact.perfect_hash(digests[:0])[:2]).tolist() == [-1, -1, -1]


def brute_runs(words: list, repeats: int, shortest: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(shortest, repeats * period):
                found.setdefault((start, end + period - start), period)  # the smallest period comes first
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("repeats, shortest", [(4, 6), (2, 2), (3, 8)])
def test_runs_equal_those_of_every_period_tried(repeats, shortest):
    pick = random.Random(repeats)
    for _ in range(700):
        words = [b"%d" % pick.randrange(pick.choice([1, 2, 3])) for _ in range(pick.randint(0, 50))]
        if len(words) > 10:
            start, period = pick.randrange(len(words) // 2), pick.randint(1, 7)
            words[start : start + 5 * period] = (words[start : start + period] * 5)[: len(words) - start]
        assert periodic.periodic_runs(words, repeats, shortest) == brute_runs(words, repeats, shortest)


def test_runs_collapse_to_one_period(docs, rows):
    found = periodic.find_runs(docs.withColumn("runs", F.lit(1))).collect()
    assert len(found) == len(rows)
    for row in found:
        words = re.findall(WORD, row["text"] or "")
        runs = brute_runs(words, 4, 6) if len(words) < 1000 else [(0, 5000, 1)]
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(run) for run in row["runs"]] == runs
        assert row["collapsed_text"] == " ".join(word for at, word in enumerate(words) if at not in gone)
    assert periodic.find_runs(docs.limit(0)).count() == 0


def test_report_names_the_longest_run(spark):
    texts = [(1, "q " + "a b " * 5 + "z " + "c d " * 5), (2, "x x x x x x y"), (3, "nothing here"), (4, None)]
    found = {row["doc_id"]: tuple(row)[1:] for row in runs_report(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found[1] == (2, 1, 10, 2, 5000, sha("1,10,2\n12,10,2\n"), sha("q a b z c d"))
    assert found[2] == (1, 0, 6, 1, 6000, sha("0,6,1\n"), sha("x y"))
    assert found[3] == (0, None, None, None, None, sha(""), sha("nothing here"))
    assert found[4] == (0, None, None, None, None, sha(""), sha(""))


def test_line_index_finds_every_line():
    for text in ["", "\n", "a", "é\n\nß", "line\n" * 50, "Ω" * 40 + "\nend", "\n" * 33]:
        for block in (1, 4, 16):
            index, lines = infilling.LineIndex(text.encode(), block), re.findall("[^\n]*\n|[^\n]+", text)
            assert index.lines == len(lines)
            for k in range(len(lines) + 1):
                before = "".join(lines[:k])
                assert index.end_of(k) == (len(before.encode()), len(before))


def test_infilled_texts_can_be_restored(docs, rows):
    found = infilling.infill_texts(docs, seed="s", rate=70)
    found = found.withColumn("restored", infilling.restored_text(F.col("infilled_text"), F.col("form"))).collect()
    assert len(found) == len(rows) and {row["form"] for row in found} == {"plain", "psm", "spm"}
    for row in found:
        text = row["text"] or ""
        assert row["restored"] == text
        if row["form"] == "plain":
            assert row["infilled_text"] == text and row["prefix_chars"] is row["middle_chars"] is None
            continue
        before, until = row["prefix_chars"], row["prefix_chars"] + row["middle_chars"]
        prefix, middle, suffix = text[:before], text[before:until], text[until:]
        assert all(part == "" or part.endswith("\n") or text.endswith(part) for part in (prefix, middle))
        parts = f"<P>{prefix}<S>{suffix}" if row["form"] == "psm" else f"<S>{suffix}<P>{prefix}"
        assert row["infilled_text"] == f"{parts}<M>{middle}"
    assert infilling.infill_texts(docs.limit(0)).count() == 0
