"""An n-gram language model with Katz backoff, trained on the corpus it scores.

Counts are discounted by Good-Turing estimates. What the discounts free goes to the words
that never followed a context, in proportion to their probabilities after the context
without its first word; each context's backoff weight is computed from all words that did
follow it, so its probabilities add up to one.

Counts live in tables partitioned over the cluster, one for each length. Documents travel
in chunks, as numbers: a chunk asks the table of words for the counts of its distinct words,
then the table of pairs for those of its distinct pairs, and so on up to the longest
n-grams, and scores its documents from the answers. A table answers from all chunks
together. Questions and answers are packed arrays, so an n-gram that is frequent in a chunk
costs as much as one that is not.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.batches import map_columns
from keelson.sources.tables import new_run_dir, stage

LARGE = 5  # counts above are reliable and not discounted
CHUNK_TOKENS = 2 << 20  # tokens after which a task closes a chunk; a document is never split
BUCKETS = 4  # parts of a table per shuffle partition

ANSWER = "chunk bigint, kind int, bucket int, packed binary, totals array<bigint>"


def pack(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, each byte position compressed on its own, empty high ones left out."""
    import zstandard

    compress = zstandard.ZstdCompressor(level=1).compress
    parts, widths = [], []
    for column in columns:
        column = np.ascontiguousarray(column if column.dtype.itemsize == 8 else column.astype("<i8"))
        widths.append((int(column.view("<u8").max(initial=1)).bit_length() + 7) // 8)
        parts += [compress(column.view("u1")[at::8].tobytes()) for at in range(widths[-1])]
    head = [len(columns), *widths, *map(len, parts)]
    return np.array([len(head), *head], dtype="<i4").tobytes() + b"".join(parts)


def unpack(packed: bytes) -> list[np.ndarray]:
    """The columns given to ``pack``, as signed numbers."""
    import zstandard

    open_part = zstandard.ZstdDecompressor().decompress
    size = int(np.frombuffer(packed, "<i4", 1)[0])
    n, *head = np.frombuffer(packed, "<i4", size, offset=4).tolist()
    columns, at, lengths = [], 4 + 4 * size, iter(head[n:])
    for width in head[:n]:
        planes = []
        for _ in range(width):
            length = next(lengths)
            planes.append(np.frombuffer(open_part(packed[at : at + length]), "u1"))
            at += length
        column = np.zeros((len(planes[0]), 8), dtype="u1")
        column[:, :width] = np.stack(planes, axis=1)
        columns.append(column.reshape(-1).view("<i8"))
    return columns


def groups(batches: Iterator[list]) -> Iterator[tuple[int, list[tuple]]]:
    """Rows that follow each other with one value in the first column, without that column."""
    rows = (row for columns in batches for row in zip(*columns))
    for key, own in groupby(rows, key=lambda row: row[0]):
        yield key, [row[1:] for row in own]


class Discounts:
    """Good-Turing discounts learned from how many things were counted once, twice and so on."""

    def __init__(self, having: list[int]):
        """``having[r - 1]`` things have count r, for r up to LARGE + 1."""
        n = [0, *having]
        self.factors = np.ones(LARGE + 2)
        common = (LARGE + 1) * n[LARGE + 1] / n[1] if n[1] else 1.0
        if all(n[1:]) and common < 1:
            for r in range(1, LARGE + 1):
                factor = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common)
                self.factors[r] = factor if 0 < factor < 1 else 1.0
        if self.factors[1] == 1:  # something must be left for what was never seen
            self.factors[1] = 0.5
        self.free = (np.arange(LARGE + 2) * (1 - self.factors))[1 : LARGE + 1]  # what a thing of count r gives up

    def shares(self, having: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The total to divide counts by, and the share left for the unseen.

        ``having`` holds the things of count 1 to LARGE in its last axis. Where none gives
        anything up, half a count is added for the unseen.
        """
        freed = having @ self.free
        extra = np.where(freed > 0, 0.0, 0.5)
        return total + extra, (freed + extra) / (total + extra)

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.factors[np.minimum(counts, LARGE + 1)]


class Words:
    """Probabilities of single words, by their counts in training."""

    def __init__(self, distinct: int, total: int, having: list[int]):
        self.distinct, self.total = distinct, total
        self.discounts = Discounts(having)
        self.divisor, self.unknown = self.discounts.shares(np.array(having[:LARGE]), np.float64(total))

    def alone(self, counts: np.ndarray) -> np.ndarray:
        """By this model; all words that training lacks share what is left."""
        return np.where(counts > 0, self.discounts(counts) / self.divisor, self.unknown)

    def smoothed(self, counts: np.ndarray) -> np.ndarray:
        """With a tenth added to each count."""
        return (counts + 0.1) / (self.total + 0.1 * (self.distinct + 1))


def having(counts: np.ndarray) -> list[int]:
    """How many of ``counts`` are 1, 2 and so on up to LARGE + 1."""
    return np.bincount(np.minimum(counts, LARGE + 2), minlength=LARGE + 3)[1 : LARGE + 2].tolist()


def make_chunks(batches: Iterator[list]) -> Iterator[list]:
    """Chunks of documents (doc_id, held_out, text): their words, and their tokens as places in those."""
    import xxhash

    def close():
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, known), dtype="<u8", count=len(known))
        hashes[0] = 0  # the end of a text, which thereby is the first word of every chunk
        hashes, places = np.unique(hashes, return_inverse=True)
        tokens = places[np.concatenate(texts)]
        training = np.repeat([not held for _, held in docs], [len(text) for text in texts])
        counts = np.bincount(tokens[training], minlength=len(hashes))
        doc_ids = np.array([doc_id or 0 for doc_id, _ in docs], dtype="<i8")
        flags = np.array([2 * (doc_id is None) + held for doc_id, held in docs])
        chunk = TaskContext.get().partitionId() << 32 | number
        return [[chunk], [pack(np.diff(hashes, prepend=np.uint64(0)), counts)], [pack(doc_ids, flags, tokens)]]

    number, size, known, docs, texts = 0, 0, None, [], []
    for rows in batches:
        for doc_id, held, text in zip(*rows):
            if known is None:
                known = defaultdict(None, {b"": 0})
                known.default_factory = known.__len__
            words = (text or "").encode().lower().split()
            texts.append(np.fromiter(map(known.__getitem__, [*words, b""]), dtype="<i4", count=len(words) + 1))
            docs.append((doc_id, held))
            size += len(words) + 1
            if size >= CHUNK_TOKENS:
                yield close()
                number, size, known, docs, texts = number + 1, 0, None, [], []
    if docs:
        yield close()


def ask_words(buckets: int):
    """Questions of each chunk to the table of words, which is dealt out by ranges of their hashes."""
    edges = np.array([k * 2**64 // buckets for k in range(buckets)], dtype="<u8")

    def ask(batches):
        for (chunk,), (words,) in batches:
            gaps, counts = unpack(words)
            hashes = np.cumsum(gaps.view("<u8"))
            cuts = [*np.searchsorted(hashes, edges).tolist(), len(hashes)]
            for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    yield [[bucket], [chunk], [pack(hashes[a:b], counts[a:b])]]

    return ask


def answer_words(buckets: int):
    """Number every word and add up its counts; the first answer of a bucket carries the bucket's totals."""

    def answer(batches):
        for bucket, rows in groups(batches):
            asked = [unpack(packed) for _, packed in rows]
            _, places = np.unique(np.concatenate([hashes.view("<u8") for hashes, _ in asked]), return_inverse=True)
            counts = np.zeros(places.max() + 1, dtype=np.int64)
            np.add.at(counts, places, np.concatenate([own for _, own in asked]))
            totals = [int((counts > 0).sum()), int(counts.sum()), *having(counts)]
            for (chunk, _), own in zip(rows, np.split(places, np.cumsum([len(x) for x, _ in asked])[:-1])):
                yield [[chunk], [1], [bucket], [pack(np.diff(own, prepend=0), counts[own])], [totals]]
                totals = None

    return answer


class Vocabulary:
    """A chunk's distinct words, with their numbers and counts from the table of words."""

    def __init__(self, tokens: np.ndarray, answers: list[tuple[int, bytes]], buckets: int, model: Words):
        ranks, counts = zip(*[unpack(answer) for _, answer in answers])
        self.of = tokens
        self.numbers = np.concatenate([np.cumsum(own) * buckets + of for own, (of, _) in zip(ranks, answers)])
        self.counts = np.concatenate(counts)
        self.chance = model.alone(self.counts)
        self.model = model

    def divisors(self, grams: np.ndarray) -> np.ndarray:
        return np.full(len(grams), self.model.divisor)

    def unseen(self, grams: np.ndarray) -> np.ndarray:
        return np.full(len(grams), self.model.unknown)


class Grams:
    """A chunk's distinct n-grams of one length: a context, one word shorter, and a word.

    ``of`` is the n-gram that ends at each token, -1 where too few of its text come before;
    a text's first word follows the end of another. ``suffix`` is the n-gram without its
    first word.

    The table of n-grams is dealt out by the context. A context with more than an average
    bucket's tokens is split over several buckets by the word, and the chunk asks all of
    them, as each knows only its part of the context's totals.
    """

    def __init__(self, below: Vocabulary | Grams, words: Vocabulary, buckets: int):
        self.below, self.words = below, words
        before = np.concatenate([[0], below.of[:-1]])
        if below is words:
            at = np.arange(len(before))
        else:
            at = np.flatnonzero((np.concatenate([[0], words.of[:-1]]) != 0) & (before >= 0))
        grams, own = np.unique(before[at] * len(words.counts) + words.of[at], return_inverse=True)
        self.context, self.word = np.divmod(grams, len(words.counts))
        self.of = np.full(len(before), -1)
        self.of[at] = own
        self.suffix = np.empty_like(grams)
        self.suffix[own] = below.of[at]

        contexts, at = np.unique(self.context, return_inverse=True)
        parts = np.minimum(1 + below.counts[contexts] * buckets // max(words.model.total, 1), buckets)
        start = np.cumsum(parts) - parts
        part = np.arange(parts.sum()) - np.repeat(start, parts)
        asked = np.repeat(contexts, parts)
        to = (below.numbers[asked] + part) % buckets
        order = np.argsort(to, kind="stable")
        self.asked, self.to = asked[order], to[order]
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        of = place[start[at] + words.numbers[self.word] % parts[at]]
        self.order = np.argsort(of, kind="stable")  # of the n-grams, as they are asked for
        self.n_grams = np.bincount(of, minlength=len(asked))

    def questions(self, training: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """For each bucket: contexts, how many n-grams of each follow and what divides the counts of
        their suffixes (twice, a whole number), then the n-grams. ``training`` marks tokens to learn from."""
        counts = np.bincount(self.of[training & (self.of >= 0)], minlength=len(self.word))[self.order]
        numbers, of_suffix = self.words.numbers[self.word[self.order]], self.below.counts[self.suffix[self.order]]
        contexts = self.below.numbers[self.asked], self.n_grams, np.rint(2 * self.below.divisors(self.asked)).astype("<i8")
        buckets, first = np.unique(self.to, return_index=True)
        cuts = [*first.tolist(), len(self.to)]
        gram_cuts = np.concatenate([[0], np.cumsum(self.n_grams)])[cuts].tolist()
        for k, bucket in enumerate(buckets.tolist()):
            own, of = slice(cuts[k], cuts[k + 1]), slice(gram_cuts[k], gram_cuts[k + 1])
            yield bucket, pack(*[column[own] for column in contexts], numbers[of], of_suffix[of], counts[of])

    def learn(self, answers: list[tuple[int, bytes]], discounts: Discounts, buckets: int) -> None:
        """Take numbers, counts and probabilities from the answers, in the order of their buckets."""
        opened = [unpack(answer) for _, answer in answers]
        self.counts, self.numbers = np.empty_like(self.word), np.empty_like(self.word)
        if opened:
            self.counts[self.order] = np.concatenate([answer[0] for answer in opened])
            self.numbers[self.order] = np.concatenate([answer[1] * buckets + of for answer, (of, _) in zip(opened, answers)])
        size = len(self.below.counts)
        followed, seen = np.zeros(size), np.zeros((size, LARGE))
        for answer, own in zip(opened, np.split(self.asked, np.flatnonzero(np.diff(self.to)) + 1)):
            np.add.at(followed, own, answer[2].view("<f8"))
            for r in range(LARGE):
                np.add.at(seen[:, r], own, answer[3 + r])
        self.divisor, left = discounts.shares(seen, self.below.counts)
        rest = self.below.unseen(np.arange(size))
        backoff = left / np.maximum(1 - followed, rest)
        self.unknown = backoff * rest  # the chance of a word that training lacks, after each context
        self.chance = np.where(
            self.counts > 0,
            discounts(self.counts) / self.divisor[self.context],
            backoff[self.context] * self.below.chance[self.suffix],
        )

    def divisors(self, grams: np.ndarray) -> np.ndarray:
        """What divides the counts of words that follow ``grams`` without their first word."""
        return self.divisor[self.suffix[grams]]

    def unseen(self, grams: np.ndarray) -> np.ndarray:
        """The chance of a word that training lacks after ``grams`` without their first word."""
        return self.unknown[self.suffix[grams]]


class Chunk:
    """A chunk's documents and what the tables have answered so far, by length of n-gram."""

    def __init__(self, packed: bytes, answers: list[list[tuple[int, bytes]]], words: Words, discounts: list[Discounts], buckets: int):
        self.doc_ids, self.flags, self.tokens = unpack(packed)
        self.words = Vocabulary(self.tokens, answers[0], buckets, words)
        self.levels, self.buckets = [self.words], buckets
        for k, known in enumerate(discounts):
            grams = Grams(self.levels[-1], self.words, buckets)
            grams.learn(answers[k + 1] if k + 1 < len(answers) else [], known, buckets)
            self.levels.append(grams)

    def questions(self) -> Iterator[tuple[int, bytes]]:
        """What to ask the table of n-grams one word longer than those known."""
        lengths = np.diff(np.flatnonzero(self.tokens == 0), prepend=-1)
        training = np.repeat(self.flags % 2 == 0, lengths)
        return Grams(self.levels[-1], self.words, self.buckets).questions(training)

    def score(self) -> list:
        """Columns of the result; every token is scored by the longest n-gram that ends there."""
        model, counts = self.words.model, self.words.counts
        chance = self.words.chance[self.tokens]
        for grams in self.levels[1:]:
            chance = np.where(grams.of >= 0, np.append(grams.chance, 0)[grams.of], chance)
        ends = np.flatnonzero(self.tokens == 0)
        starts = np.concatenate([[0], ends[:-1] + 1])
        add = lambda values: np.add.reduceat(values, starts)
        doc_ids = [None if flag > 1 else doc_id for doc_id, flag in zip(self.doc_ids.tolist(), self.flags.tolist())]
        return [
            doc_ids,
            self.flags % 2 == 1,
            ends + 1 - starts,
            add((counts > 0).astype(np.int64)[self.tokens]),
            np.full(len(ends), model.total),
            add(np.log10(model.smoothed(counts))[self.tokens]),
            add(np.log10(chance)),
        ]


def answer_grams(kind: int, below: Discounts, last: bool):
    """Number every n-gram, add up its counts, and for each context what followed it.

    An answer holds the n-grams' counts and numbers, then for each context asked for the
    probability that all words that followed it have after the shorter context, and how many
    did so once, twice, up to LARGE times. ``below`` discounts the n-grams one word shorter.
    Of the ``last`` length nobody needs the numbers, which are then zero.
    """

    def answer(batches):
        for bucket, rows in groups(batches):
            asked = [unpack(packed) for _, packed in rows]
            contexts, n_grams, divisors, word, of_suffix, counts = map(np.concatenate, zip(*asked))
            distinct, context_of = np.unique(contexts, return_inverse=True)
            context = np.repeat(context_of, n_grams)
            chance = below(of_suffix) / (np.repeat(divisors, n_grams) / 2)
            order = np.lexsort((word, context))
            new = np.ones(len(order), dtype=bool)
            new[1:] = (np.diff(context[order]) != 0) | (np.diff(word[order]) != 0)
            first = np.flatnonzero(new)
            sums = np.add.reduceat(counts[order], first) if len(first) else counts
            numbers = np.empty_like(order)
            numbers[order] = np.cumsum(new) - 1
            counts = sums[numbers]
            if last:
                numbers[:] = 0

            known = sums > 0
            context, chance = context[order][first][known], chance[order][first][known]
            followed = np.bincount(context, weights=chance, minlength=len(distinct))
            seen = [np.bincount(context[sums[known] == r], minlength=len(distinct)) for r in range(1, LARGE + 1)]
            totals, gram, at = having(sums), 0, 0
            for (chunk, _), (own, own_grams, *_) in zip(rows, asked):
                of, n = context_of[at : at + len(own)], int(own_grams.sum())
                packed = pack(counts[gram : gram + n], numbers[gram : gram + n], followed[of], *[column[of] for column in seen])
                yield [[chunk], [kind], [bucket], [packed], [totals]]
                totals, gram, at = None, gram + n, at + len(own)

    return answer


def totals(answers: DataFrame, size: int) -> list[int]:
    """The sums of the buckets' totals."""
    return [n or 0 for n in answers.agg(*[F.sum(F.col("totals")[k]) for k in range(size)]).first()]


def score_texts(docs: DataFrame, longest: int = 2) -> DataFrame:
    """Score every text of docs (doc_id, text), learning from nine tenths of them.

    A word's probability depends on up to ``longest`` - 1 words before it, at least one.
    Three-word n-grams move about two and a half times as much data as pairs.

    Held out are documents whose crc32 of the doc_id as text is a multiple of ten. Tokens
    are runs of non-white-space in ASCII lower case and one end token; words are told apart
    by 64-bit hashes. Returns doc_id, held_out, n_tokens, n_known (tokens that occur in
    training), train_tokens, base_score (log10 probability by smoothed single tokens) and
    score (by this model). All words that training lacks share one probability. A null text
    is the end token alone. Every row is scored, also when its doc_id is repeated or null;
    a null doc_id is trained on.
    """
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "language-model")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = BUCKETS * tasks
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    rows = docs.select(F.col("doc_id").cast("bigint"), held_out.alias("held_out"), F.col("text").cast("string"))
    chunks = stage(map_columns(rows, make_chunks, "chunk bigint, words binary, packed binary"), f"{run}/chunks")

    def table(questions: DataFrame, answer, path: str) -> DataFrame:
        dealt = questions.repartition(tasks, "bucket").sortWithinPartitions("bucket")
        return stage(map_columns(dealt, answer, ANSWER, rows=1), path)

    def gathered(*answers: DataFrame) -> DataFrame:
        parts = chunks.select("chunk", F.lit(0).alias("kind"), F.lit(0).alias("bucket"), "packed")
        for part in answers:
            parts = parts.union(part.select(parts.columns))
        return parts.repartition(tasks, "chunk").sortWithinPartitions("chunk", "kind", "bucket")

    question = "bucket int, chunk bigint, packed binary"
    asked = map_columns(chunks.select("chunk", "words"), ask_words(buckets), question, rows=1)
    of_words = table(asked, answer_words(buckets), f"{run}/words")
    distinct, total, *counted = totals(of_words, LARGE + 3)
    words = Words(distinct, total, counted)

    def opened(batches, discounts):
        for number, parts in groups(batches):
            kinds = [[part[1:] for part in own] for _, own in groupby(parts, key=lambda part: part[0])]
            yield number, Chunk(kinds[0][0][1], kinds[1:], words, discounts, buckets)

    def ask_grams(discounts: list[Discounts]):
        def ask(batches):
            for number, chunk in opened(batches, discounts):
                yield from ([[bucket], [number], [packed]] for bucket, packed in chunk.questions())

        return ask

    answers, discounts = [of_words], []
    for length in range(2, longest + 1):
        asked = map_columns(gathered(*answers), ask_grams([*discounts]), question, rows=1)
        below = discounts[-1] if discounts else words.discounts
        answers.append(table(asked, answer_grams(length, below, length == longest), f"{run}/grams-{length}"))
        discounts.append(Discounts(totals(answers[-1], LARGE + 1)))

    def score(batches):
        yield from (chunk.score() for _, chunk in opened(batches, discounts))

    result = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return map_columns(gathered(*answers), score, result, rows=1)
