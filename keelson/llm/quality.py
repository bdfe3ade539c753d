"""Document quality by weak supervision: rules vote, and their accuracies are learned.

Each rule looks at one property of a text and votes good, bad or abstains. No rule is
trusted outright: expectation-maximisation over the votes of all documents estimates how
often each rule votes bad on good documents and on every kind of bad ones, and these rates
give each document a probability of being good. Bad documents come in kinds, one for each
rule's fault, because texts that shout, say, rarely have the faults of spam tables. Only
the counts of vote patterns leave the cluster.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.sources.tables import new_run_dir, stage

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_shouts"]

# Per rule: a ratio of measures, the value up to which it votes good, and the value from
# which it votes bad. In between, and where the ratio has no base, it abstains.
RULES: dict[str, tuple[str, str, float, float]] = {
    "symbols": ("n_symbols", "n_words", 0.02, 0.1),
    "capitals": ("n_upper", "word_chars", 0.2, 0.5),
    "shouts": ("n_shouts", "n_words", 0.05, 0.3),
    "repeated_words": ("n_repeat_words", "n_words", 0.2, 0.5),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.1, 0.3),
    "word_length": ("word_chars", "n_words", 7.0, 10.0),
}

# What the rules' authors expect, counted as this many documents: the share of bad ones,
# and how often a rule votes bad on good documents, on its own kind of bad ones, on others.
EXPECTED_DOCS, BAD_SHARE, FALSE_ALARMS, OWN_FAULT, OTHER_FAULT = 50.0, 0.1, 0.002, 0.9, 0.1


def add_measures(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The MEASURES of every text beside the columns ``keep``; all are 0 for a null text.

    Words are runs of non-white-space. n_dup_lines counts lines with a word that equal an
    earlier line, n_lines all lines with a word. n_repeat_words counts the words inside
    three-word windows that occur more than once in the text, first occurrences included.
    """
    names = [name for name in (docs.columns if keep is None else keep) if name not in MEASURES]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def without(chars: str) -> Column:
        return F.length(F.translate(text, chars, ""))

    # Every step uses an array of the step before more than once, so Spark computes it once.
    rows = docs.select(
        *names,
        F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: F.translate(line, WHITE_SPACE, "") != "").alias("_lines"),
        without(WHITE_SPACE).alias("word_chars"),
        (F.length(text) - without(SYMBOLS)).alias("n_symbols"),
        (F.length(text) - without("!")).alias("n_shouts"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", ""))).alias("n_upper"),
    )
    words, size = F.col("_words"), F.size("_words")
    window = F.transform(
        F.sequence(F.lit(0), size - 3), lambda k: F.xxhash64(F.get(words, k), F.get(words, k + 1), F.get(words, k + 2))
    )
    rows = rows.select(
        *names,
        "word_chars",
        "n_symbols",
        "n_shouts",
        "n_upper",
        size.alias("n_words"),
        F.size("_lines").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.when(size >= 3, window).otherwise(F.array().cast("array<bigint>")).alias("_windows"),
    )
    windows = F.col("_windows")
    places = F.arrays_zip(windows.alias("hash"), F.sequence(F.lit(0), F.size(windows) - 1).alias("at"))
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    rows = rows.withColumn("_sorted", F.when(repeats, F.sort_array(places))).drop("_windows")
    order = F.col("_sorted")

    def repeated(place: Column, k: Column) -> Column:
        before, after = F.get(order, k - 1)["hash"], F.get(order, k + 1)["hash"]
        return place["hash"].eqNullSafe(before) | place["hash"].eqNullSafe(after)

    covered = F.transform(F.filter(order, repeated), lambda p: F.array(p["at"], p["at"] + 1, p["at"] + 2))
    n_repeat = F.when(order.isNull(), 0).otherwise(F.size(F.array_distinct(F.flatten(covered))))
    rows = rows.withColumn("n_repeat_words", n_repeat)
    return rows.select(*names, *[F.col(name).cast("bigint").alias(name) for name in MEASURES])


def votes() -> dict[str, Column]:
    """Per rule a column of 1 (good), -1 (bad) or 0 (abstains) over the MEASURES."""
    out = {}
    for rule, (part, base, good, bad) in RULES.items():
        ratio = F.col(part) / F.nullif(F.col(base), F.lit(0))
        out[rule] = F.when(ratio <= good, 1).when(ratio >= bad, -1).otherwise(0)
    return out


def learn_rules(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> list[tuple[float, list[dict[int, float]]]]:
    """Learn from how many documents have each vote pattern what a vote says.

    Returns for every kind of bad document its log-odds against a good one: those before
    any vote, and what each rule's vote of 1, -1 or 0 adds. An abstention adds nothing.
    """
    n_rules = len(next(iter(patterns), ()))
    rules, kinds = range(n_rules), range(n_rules + 1)  # kind 0 is good, kind k has the fault of rule k - 1
    expected = [1 - BAD_SHARE] + [BAD_SHARE / max(1, n_rules)] * n_rules
    alarm = [[FALSE_ALARMS if k == 0 else OWN_FAULT if k == r + 1 else OTHER_FAULT for r in rules] for k in kinds]
    prior, share = [row[:] for row in alarm], expected[:]
    for _ in range(rounds):
        odds = _odds(share, alarm)
        mass = [EXPECTED_DOCS * x for x in expected]
        voted = [[m] * n_rules for m in mass]
        against = [[m * x for x in row] for m, row in zip(mass, prior)]
        for pattern, n in patterns.items():
            likely = [1.0] + [exp(start + sum(w[v] for w, v in zip(weights, pattern))) for start, weights in odds]
            for k in kinds:
                part = n * likely[k] / sum(likely)
                mass[k] += part
                for r, vote in enumerate(pattern):
                    voted[k][r] += part * (vote != 0)
                    against[k][r] += part * (vote < 0)
        share = [m / sum(mass) for m in mass]
        alarm = [[a / v for a, v in zip(*rows)] for rows in zip(against, voted)]
    return _odds(share, alarm)


def _odds(share: list[float], alarm: list[list[float]]) -> list[tuple[float, list[dict[int, float]]]]:
    good = alarm[0]
    return [
        (log(part / share[0]), [{1: log((1 - x) / (1 - g)), -1: log(x / g), 0: 0.0} for x, g in zip(row, good)])
        for part, row in zip(share[1:], alarm[1:])
    ]


def judge_quality(docs: DataFrame, least: float = 0.5, min_words: int = 50, keep: list[str] | None = None) -> DataFrame:
    """Add MEASURES, base_failed, good_probability and kept to every document (text).

    ``base_failed``: fewer than ``min_words`` words, or over half of them in repeated
    windows. ``kept``: not failed, and good with a probability of at least ``least``. A
    null or empty text fails. Columns of these names are replaced.
    """
    run = new_run_dir(docs.sparkSession, "quality")
    measured = stage(add_measures(docs, keep), f"{run}/measures")
    rules = votes()
    counted = measured.groupBy(*[vote.alias(rule) for rule, vote in rules.items()]).count()
    patterns = {tuple(row)[:-1]: row["count"] for row in counted.collect()}  # at most 3 ** rules rows
    bad = F.lit(0.0)
    for start, weights in learn_rules(patterns):
        odds = F.lit(start)
        for vote, weight in zip(rules.values(), weights):
            odds = odds + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(0.0)
        bad = bad + F.exp(odds)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed).withColumn("good_probability", 1 / (1 + bad))
    return measured.withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= least))
