"""Each operator against a plain recomputation, on small made-up rows with odd cases among them."""

from __future__ import annotations

import hashlib
import json
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from keelson.llm import decontamination, extraction, language_model, packing, passages, pii, quality, sharding, simhash, token_files
from keelson.llm.components import connected_components
from keelson.sources.tables import new_run_dir

WORD = "[^\x20\x09-\x0d]+"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: random words, copies, near copies, nothing at all, and one that is very long."""
    pick = random.Random(3)
    vocabulary = ["the", "of", "Über", "naïve", "x1,", "end.", "Ω"] + [f"word{k}" for k in range(150)]
    made = {k: " ".join(pick.choices(vocabulary, k=pick.randint(1, 150))) for k in range(1, 60)}
    passage = " ".join(pick.choices(vocabulary, k=60))
    made |= {60: None, 61: "", 62: " \n\t ", 63: made[5], 64: made[5], 65: made[7] + " more", 66: f"{passage} a b", 67: f"c {passage}\n{passage}"}
    made[68] = "  ".join(pick.choices(vocabulary, k=9000)) + " \n <|endoftext|>\x85\x1cend "
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, v, "other") for k, v in texts.items()], "doc_id long, text string, n_words string")


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, n_words string")


def rows_by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def test_shards_are_even_and_few_slots_move(spark, docs):
    names = [f"s{k}" for k in range(10)]
    full, fewer = (np.array(sharding.lookup_table(x, 1009)) for x in (names, names[:-1]))
    assert max(np.bincount(full)) - min(np.bincount(full)) <= 1
    assert np.mean(full[full < 9] != fewer[full < 9]) < 0.25
    placed = sharding.assign_shards(docs.unionByName(docs), ["doc_id"], names, 1009)
    assert placed.count() == 2 * docs.count() == 2 * placed.select("doc_id", "shard").distinct().count()
    nulls = spark.createDataFrame([(None, str(k), "") for k in range(200)], docs.schema)
    assert sharding.assign_shards(nulls, ["doc_id"], names, 1009).select("shard").distinct().count() == 10


def test_packing_keeps_every_token_and_wastes_little(spark, docs, texts):
    path = tokenizer("word_bpe_49k.json")
    encode = Tokenizer.from_file(path)
    ids = {k: encode.encode(v or "", add_special_tokens=False).ids + [0] for k, v in texts.items()}
    pieces = packing.pack_documents(docs, path, capacity=256, end_id=0).toPandas()
    for row in pieces.itertuples():
        own = np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        assert row.length == len(own) and row.ids_crc32 == zlib.crc32(own.tobytes())
    assert pieces["length"].sum() == sum(map(len, ids.values()))
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= 256
    assert pieces["sequence_id"].nunique() <= math.ceil(pieces["length"].sum() / 256) + 1
    assert packing.pack_documents(empty(spark), path).count() == 0


def test_token_files_round_trip(spark, docs, texts):
    path = tokenizer("byte_bpe_50k.json")
    encode = Tokenizer.from_file(path)
    folder = new_run_dir(spark, "token-test")
    token_files.write_token_files(docs, folder, path, end_id=2)
    read, start = rows_by_id(token_files.read_token_files(spark, folder)), 0
    for k in sorted(texts):
        ids = np.array(encode.encode(texts[k] or "", add_special_tokens=False).ids + [2], "<u4")
        assert (read[k]["start"], read[k]["n_tokens"], read[k]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_document(spark, folder, 63) == token_files.read_document(spark, folder, 5)


def test_repeated_passages_go_from_later_documents(spark, docs, texts):
    words = {k: (v or "").encode().split() for k, v in texts.items()}
    first = {}
    for k in sorted(words):
        for at in range(len(words[k]) - 12):
            first.setdefault(tuple(words[k][at : at + 13]), k)
    found = rows_by_id(passages.remove_repeats(docs))
    for k, own in words.items():
        gone = {i for at in range(len(own) - 12) if first[tuple(own[at : at + 13])] < k for i in range(at, at + 13)}
        assert found[k]["kept_text"].encode() == b" ".join(w for i, w in enumerate(own) if i not in gone)
        assert (found[k]["n_words"], found[k]["n_removed"]) == (len(own), len(gone))
    assert passages.remove_repeats(empty(spark)).count() == 0


@pytest.mark.parametrize("item_bytes", [1 << 20, 100])
def test_test_items_are_found(spark, docs, texts, monkeypatch, item_bytes):
    monkeypatch.setattr(decontamination, "ITEM_BYTES", item_bytes)
    items = {1: " ".join(texts[68].split()[20:45]).upper(), 2: "of THE word3", 3: None, 10: "...", 11: texts[9]}
    found = rows_by_id(decontamination.find_test_items(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")))
    patterns = {}
    for item, text in items.items():
        own = decontamination.words(text)
        for at in range(max(1, len(own) - 9) if own else 0):
            patterns.setdefault(tuple(own[at : at + 10]), set()).add(str(item))
    for k, text in texts.items():
        own, hit, ids = decontamination.words(text), set(), set()
        for pattern, of in patterns.items():
            for at in range(len(own) - len(pattern) + 1):
                if tuple(own[at : at + len(pattern)]) == pattern:
                    hit |= set(range(at, at + len(pattern)))
                    ids |= of
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert tuple(found[k])[-5:] == (len(own), len(hit), len(ids), digest, bool(hit))
    assert found[9]["contaminated"] and found[68]["contaminated"]


def test_near_fingerprints_form_groups(spark, docs, texts):
    pick = random.Random(5)
    base = [pick.getrandbits(64) for _ in range(40)]
    values = sorted({0, *base, *[x ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64) for x in base for _ in range(8)]})
    signed = [(int(np.array(x, "<u8").view("<i8")),) for x in values]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"), 2)
    found = {row["node"]: row["component"] for row in connected_components(links).collect()}
    root = {x: x for (x,) in signed}
    for at, (x,) in enumerate(signed):
        for (y,) in signed[at + 1 :]:
            if ((x ^ y) & (1 << 64) - 1).bit_count() <= 2:
                old, new = root[x], root[y]
                root = {k: new if v == old else v for k, v in root.items()}
    groups = lambda of: sorted(sorted(k for k in root if of(k) == v) for v in {of(k) for k in root})
    assert groups(lambda k: found.get(k, k)) == groups(root.get)

    grouped = rows_by_id(simhash.near_duplicates(docs.unionByName(docs.where("doc_id = 5"))))
    assert {grouped[k]["component_id"] for k in (5, 63, 64)} == {5} and {grouped[k]["component_id"] for k in (60, 61, 62)} == {60}
    assert grouped[60]["fingerprint"] == "0" * 16


def test_measures_and_learned_rules(spark, docs, texts):
    found = rows_by_id(quality.judge_quality(docs))
    for k, text in texts.items():
        own = re.findall(WORD, text or "")
        windows = list(zip(own, own[1:], own[2:]))
        seen = Counter(windows)
        repeated = {i for at, window in enumerate(windows) if seen[window] > 1 for i in range(at, at + 3)}
        assert (found[k]["n_words"], found[k]["word_chars"], found[k]["n_repeat_words"]) == (len(own), sum(map(len, own)), len(repeated))
    # Made-up votes: nearly all documents are clean, some shout, some are full of symbols.
    clean, shouting, symbols = (1, 1, 1), (1, -1, -1), (-1, 1, 1)
    odds = quality.learn_rules({clean: 9000, shouting: 400, symbols: 600})
    bad = lambda votes: sum(math.exp(start + sum(w[v] for w, v in zip(weights, votes))) for start, weights in odds)
    assert bad(clean) < 0.1 and bad(shouting) > 1 and bad(symbols) > 1


def test_surrogates_keep_format_and_identity(spark):
    # Personal data made up for the test.
    rows = [
        (1, "Mrs Anna Kovac, anna.kovac@corp.example.org, +1 (415) 555-0199, 4111 1111 1111 1111"),
        (2, "ANNA.KOVAC@CORP.EXAMPLE.ORG from 10.1.2.3"),
        (3, None),
        (4, "nothing here"),
    ]
    out = rows_by_id(pii.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key"))
    assert [out[k]["n_entities"] for k in (1, 2, 3, 4)] == [4, 2, 0, 0]
    assert out[3]["text"] is None and out[4]["text"] == "nothing here"
    mail = re.search(r"[\w.]+@[\w.]+\.org", out[1]["text"])[0]
    assert out[2]["text"].startswith(mail.upper()) and mail != "anna.kovac@corp.example.org"
    assert re.fullmatch(r"Mrs [A-Z][a-z]{2}a [A-Z][a-z]{4}, \S+, \+1 \(\d{3}\) \d{3}-\d{4}, \d{4} \d{4} \d{4} \d{4}", out[1]["text"])


def test_article_text_without_the_rest(spark):
    # Pages made up for the test: a layout without article tags, and one broken page.
    def page(k):
        return f"""<html><head><title>Title {k}</title></head><body><div class="x1"><span>Our Site</span></div>
        <div class="c{k}"><div><h2>Head {k}</h2><p>First&nbsp;&amp; <b>bold</b> {k}<p>Second\n {k * 7} text<div>Printed by Us</div></div></div>
        <div class="comments"><p>I disagree {k}</p></div><form>Search</form></body></html>"""

    rows = [(k, "http://h.example/a", page(k)) for k in range(8)] + [(8, None, "<p>a < b<p>c"), (9, "http://h.example", None)]
    out = {row["page_id"]: row for row in extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k in range(8):
        assert out[k]["text"] == f"Head {k}\nFirst & bold {k}\nSecond {k * 7} text"
    assert out[8]["text"] == "a < b\nc" and (out[9]["text"], out[9]["n_chars"]) == ("", 0)


def extracted(spark, pages: list[str]) -> list[str]:
    rows = [(k, "http://h.example/a", page) for k, page in enumerate(pages)]
    out = extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [row["text"] for row in out.orderBy("page_id").collect()]


def test_elements_of_few_pages_are_article_text(spark):
    # Pages made up for the test: only one has a quote and a list, all have the same last line.
    rare = ["<blockquote>Quoted once</blockquote><ul><li>One</li><li>Two</li></ul>", "", "", "", ""]
    pages = [f"<title>T{k}</title><article><p>Text {k}</p>{x}<h6>Our Site</h6></article>" for k, x in enumerate(rare)]
    assert extracted(spark, pages) == ["Text 0\nQuoted once\nOne\nTwo", "Text 1", "Text 2", "Text 3", "Text 4"]


def test_classes_that_mention_a_sidebar_hide_no_article(spark):
    # Pages made up for the test.
    inner = "<article class='post comment-open'><h1>Head</h1><p>Text</p></article><div class='site-comments'>I disagree</div>"
    page = f"<body class='has-sidebar'><div class='content with-sidebar'>{inner}</div><div class='sidebar'>More</div></body>"
    wrapped = "<div class='sidebar'><h1>Head</h1><p>Text</p><div class='share'>Tell</div></div><div class='footer'>End</div>"
    assert extracted(spark, [page, wrapped]) == ["Head\nText", "Head\nText"]


def test_short_articles_come_without_site_header(spark):
    # Pages made up for the test.
    head, beside = "<header><h1>Our Site</h1></header>", "<div>Much more text stands beside the article</div>"
    page = f"<body>{head}<article><header><h1>Head</h1></header><p>Text</p></article>{beside}</body>"
    plain = f"<body>{head}<div><h2>Head</h2><p>Text</p></div></body>"
    teaser = "<body><div><h1>Head</h1><p>A text that is long enough</p></div><article>Read on</article></body>"
    assert extracted(spark, [page, plain, teaser]) == ["Head\nText", "Head\nText", "Head\nA text that is long enough"]


def test_a_very_frequent_text_keeps_all_its_rows_in_one_group(spark):
    # Made up for the test: half of all rows have one text, and most others one of their own.
    texts = ["the same words in every copy"] * 60 + [f"text {k} has words {k * 7} of its own {k * k}" for k in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    grouped = simhash.near_duplicates(rows).collect()
    assert sorted(row["doc_id"] for row in grouped) == list(range(120))
    assert {row["component_id"] for row in grouped if row["doc_id"] < 60} == {0}
    assert sum(row["is_first"] for row in grouped) == len({row["component_id"] for row in grouped})


def test_broken_tags_cost_no_text_and_no_time(spark):
    # Pages made up for the test.
    pages = [
        "<p data-x=don't>First text. He can't go.</p><p>Second</p>",
        '<p title="x>Two',
        """<p title="a > b" class='x'>Three</p><p data-class="menu">Four</p><!--> five <!-- a > b --><br/>six""",
        "Seven<p>" + "<a " * 350_000,
        "Eight" + """<a b="><i" c='>""" * 60_000,
    ]
    begun = time.monotonic()
    for page in pages[3:]:
        extraction.parse(page)
    assert time.monotonic() - begun < 5
    found = extracted(spark, pages)
    assert found[:4] == ["First text. He can't go.\nSecond", "Two", "Three\nFour\nfive six", "Seven"] and found[4].startswith("Eight")


def test_generated_class_names_keep_templates_small(spark):
    # Pages made up for the test: a class of its own on every page, and a layout that all share.
    name = lambda k: "".join(chr(97 + int(digit)) for digit in str(k))
    pages = [f"<title>T{k}</title><div><p>Our Site</p></div><div class='x{name(k)}'><p>Text {k}</p></div>" for k in range(3000)]
    rows = spark.createDataFrame([("h", page) for page in pages], "host string, html string")
    (row,) = extraction.induce_templates(rows).collect()
    assert len(list(extraction.nodes_of(json.loads(row["template"])))) <= extraction.NODES
    assert extracted(spark, pages) == [f"Text {k}" for k in range(3000)]


def test_backoff_probabilities_add_up_and_beat_single_words(spark):
    pick = random.Random(9)
    follow = {k: pick.sample(range(40), 3) for k in range(40)}  # made-up grammar: three words may follow each
    rows = []
    for k in range(600):
        word, text = pick.randrange(40), []
        for _ in range(20):
            text.append(f"w{word}")
            word = pick.choice(follow[word])
        rows.append((k, " ".join(text)))
    scored = language_model.score_texts(spark.createDataFrame([*rows, (1000, None)], "doc_id long, text string")).toPandas()
    held = scored[scored["held_out"]]
    assert len(scored) == 601 and held["score"].sum() > 0.6 * held["base_score"].sum() and (scored["score"] < 0).all()


@pytest.mark.parametrize("chunk_tokens,longest", [(1 << 20, 2), (500, 2), (1 << 20, 3), (500, 3), (500, 4)])
def test_scores_equal_plain_katz_backoff(spark, docs, texts, monkeypatch, chunk_tokens, longest):
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", chunk_tokens)
    tokens = {k: [*(v or "").encode().lower().split(), b""] for k, v in texts.items()}
    training = [v for k, v in tokens.items() if zlib.crc32(str(k).encode()) % 10]
    single = Counter(w for v in training for w in v)
    total = sum(single.values())

    def factors(counts):
        n = Counter(counts)
        common = 6 * n[6] / n[1] if n[1] else 1
        found = {r: ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if common < 1 and all(n[i] for i in range(1, 7)) else 1 for r in range(1, 6)}
        found = {r: d if 0 < d < 1 else 1 for r, d in found.items()}
        return found | ({1: 0.5} if found[1] == 1 else {})

    def context(text, at, size):
        """The ``size`` tokens before a place; the end of another text stands before the first."""
        own = (b"", *text)[: at + 1]
        return own[-size:] if size else ()

    followers = {}  # how often each word follows each context
    for text in training:
        for at, word in enumerate(text):
            for size in range(min(longest - 1, at + 1) + 1):
                followers.setdefault(context(text, at, size), Counter())[word] += 1
    discount = {k: factors(c for own, words in followers.items() if len(own) == k for c in words.values()) for k in range(longest)}

    def shares(own):
        """Discounted probabilities of the words that follow a context, and the share of all others."""
        counts, size = followers[own], sum(followers[own].values())
        kept = {w: c * discount[len(own)].get(c, 1) for w, c in counts.items()}
        extra = 0.5 if size - sum(kept.values()) < 1e-9 else 0
        return {w: k / (size + extra) for w, k in kept.items()}, (size - sum(kept.values()) + extra) / (size + extra)

    model = {own: shares(own) for own in followers}
    weights = {}

    def chance(own, word):
        seen, left = model.get(own, ({}, 1))
        if word in seen:
            return seen[word]
        if not own:
            return left  # all words that training lacks share it
        if own not in weights:
            weights[own] = left / (1 - sum(chance(own[1:], w) for w in seen))
        return weights[own] * chance(own[1:], word)

    for own in list(followers)[:: 1 + len(followers) // 50]:
        assert math.isclose(sum(chance(own, w) for w in [*single, None]), 1)

    found = rows_by_id(language_model.score_texts(docs, longest))
    assert len(found) == len(texts)
    for k, own in tokens.items():
        score = sum(math.log10(chance(context(own, at, min(longest - 1, at + 1)), word)) for at, word in enumerate(own))
        base = sum(math.log10((single[w] + 0.1) / (total + 0.1 * (len(single) + 1))) for w in own)
        assert (found[k]["n_tokens"], found[k]["n_known"], found[k]["train_tokens"]) == (len(own), sum(w in single for w in own), total)
        assert math.isclose(found[k]["score"], score, rel_tol=1e-9) and math.isclose(found[k]["base_score"], base, rel_tol=1e-9)


def test_scores_of_no_texts_and_repeated_rows(spark, docs):
    assert language_model.score_texts(empty(spark)).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b"), (8, None)], "doc_id long, text string")
    scored = language_model.score_texts(odd).toPandas()
    assert len(scored) == 4 and scored["score"].notna().all() and scored["doc_id"].isna().sum() == 1


def test_addresses_are_found_in_texts_of_any_shape(spark):
    # Made up for the test: long words, a domain with too many labels, an address right after a phone number.
    texts = ["g" * 50_000 + " ann@example.org", "x@" + "a." * 20_000 + "com", "+1 555-123-4567.joe@example.org", None, "a" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    replaced = {r["doc_id"]: r for r in pii.replace_personal_data(docs, "test").collect()}
    assert [replaced[k]["n_entities"] for k in range(5)] == [1, 0, 2, 0, 1]
    assert replaced[1]["text"] == texts[1] and replaced[3]["text"] is None
    assert "ann@" not in replaced[0]["text"] and "joe@" not in replaced[2]["text"]


def replaced(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [row["text"] for row in pii.replace_personal_data(docs, "key").orderBy("doc_id").collect()]


def test_short_names_get_surrogates_of_their_own(spark):
    # Made-up names: more of two letters than there are surrogates of two letters.
    names = [f"Mr {a}{b}" for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "aeiou"]
    new = replaced(spark, names)
    assert len(set(new)) == len(names) and not set(new) & set(names)
    assert all(re.fullmatch("Mr [A-Z][a-z]+", x) for x in new)


def test_addresses_of_every_script_are_replaced(spark):
    # Made-up addresses; the last two have no letter or digit before the top domain, or none that is common.
    local = ["김민준", "王小明", "محمد", "דוד", "ñß"]
    new = replaced(spark, [f"{x}@gmail.com" for x in local] + ["王@王.com", "-@-.com", "ᚠᚢ@ᚠ.com"])
    for old, text in zip(local, new):
        assert len(text.split("@")[0]) == len(old) and text.split("@")[0] != old and text.endswith(".com")
    assert "王@王" not in new[5] and new[6] != "-@-.com" and "ᚠ" not in new[7]


def test_phones_and_later_mentions_are_replaced(spark):
    # Made-up people and numbers.
    people = "Mrs Anna Kovac came. Mrs. Kovac left; Kovac's dog and KOVAC stayed, Kovacs too."
    new = replaced(spark, [people, "Call +14155550199, (415)555-0199 or 030 12345678.", "Mrs Kovac"])
    own = re.fullmatch(r"Mrs (\w+) (\w+) came. Mrs. (\w+) left; (\w+)'s dog and (\w+) stayed, Kovacs too.", new[0]).groups()
    assert own[1] == own[2] == own[3] == own[4].capitalize() == new[2][4:] != "Kovac" and own[0] != "Anna"
    assert re.fullmatch(r"Call \+\d{11}, \(\d{3}\)\d{3}-\d{4} or \d{3} \d{8}\.", new[1])
    assert not re.search("4155550199|555-0199|12345678", new[1])


def test_columns_may_have_any_name(spark):
    """Columns named like those that the operators use on the way, and one with a dot, come through unchanged."""
    extra = {"group": "g", "host": "h", "template": "t", "a.b": "d"}
    made = [(k, f"{k} some words of a text", f"<p>Page {k}</p>", "http://x.org/a", *extra.values()) for k in range(4)]
    names = "doc_id long, text string, html string, url string, `group` string, host string, template string, `a.b` string"
    rows = spark.createDataFrame(made, names)
    for result in (
        simhash.near_duplicates(rows),
        extraction.extract_text(rows),
        sharding.assign_shards(rows, ["doc_id"], ["s0", "s1"], 11),
    ):
        found = result.collect()
        assert len(found) == 4 and all(row[name] == value for row in found for name, value in extra.items())
    assert {row["text"] for row in extraction.extract_text(rows).collect()} == {f"Page {k}" for k in range(4)}


def test_ordinary_numbers_and_words_stay(spark):
    # Made-up sentences.
    plain = [
        "12.500.000 people and 10 000 000 cars, 1.234.567.890 in all",
        "ISBN 978-3-16-148410-0, 9783161484100 and 978-0306-40615-7",
        "At 1700000000123 or 1700000000, on 2024-05-17, version 10.12.1334",
        "The Apache License, Version 2.0, January 2004",
    ]
    assert replaced(spark, plain) == plain
    may = replaced(spark, ["Dr May came in. In May 2024 it rained, and in May it snowed."])[0]
    assert may.endswith(" came in. In May 2024 it rained, and in May it snowed.") and not may.startswith("Dr May ")


def test_names_of_every_form_are_replaced_whole(spark):
    # Made-up people and numbers.
    new = replaced(spark, ["John Smith wrote; Smith left.", "Mrs McDonald's", "Mr O'Brien", "Tel. 12 345 678", "212 555 0199", "3782 822463 10005"])
    first = re.fullmatch(r"([A-Z][a-z]+) ([A-Z][a-z]+) wrote; (\w+) left.", new[0]).groups()
    assert first[0] != "John" and first[1] == first[2] != "Smith"
    assert re.fullmatch(r"Mrs [A-Z][a-z][A-Z][a-z]{5}'s", new[1]) and "onald" not in new[1]
    assert re.fullmatch(r"Mr [A-Z]'[A-Z][a-z]{4}", new[2]) and "rien" not in new[2]
    assert all(re.sub("[0-9]", "9", a) == b for a, b in zip(new[3:], ["Tel. 99 999 999", "999 999 9999", "9999 999999 99999"]))
    assert not {"Tel. 12 345 678", "212 555 0199", "3782 822463 10005"} & set(new)
