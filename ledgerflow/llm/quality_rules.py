"""Filters documents by many weak quality rules whose reliability is estimated from the corpus itself.

Each rule looks at one property of a text and votes good or bad, or abstains. Expectation-maximisation over
the counts of vote patterns estimates how often each rule is right and how common its fault is; both give
every document a posterior probability of being good. A rule that often errs rejects no document alone.
Everything on the way is a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MARKS = "!?"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3
# How often a rule accuses documents with its fault. Votes can't tell: those it misses look like good ones.
HIT = 0.9


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a run of three words found twice or more in the text.

    Runs are told apart by a hash of at least 40 bits that shares one number with the run's position,
    so that sorting the numbers brings equal runs together.
    """
    # The first power of two above the number of words.
    low = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(F.size(words))))

    def runs(text: Column) -> Column:
        hashes, low = text["hashes"], text["low"]
        pack = lambda i: (F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]).bitwiseAND(-low)).bitwiseOR(i.cast("bigint"))
        return F.when(F.size(hashes) >= WINDOW, F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), pack)).otherwise(
            F.array().cast("array<bigint>"))

    def covered(pair: Column) -> Column:
        runs, low = pair["runs"], pair["low"]
        same = lambda x, i: F.coalesce(x.bitwiseXOR(F.get(runs, i)) < low, F.lit(False)) & (x.bitwiseXOR(F.get(runs, i)) >= 0)
        twice = F.filter(runs, lambda x, i: same(x, i - 1) | same(x, i + 1))
        places = F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(low - 1)))
        start = F.struct(F.lit(-WINDOW).cast("bigint").alias("at"), F.lit(0).cast("bigint").alias("n"))
        return F.aggregate(places, start, lambda s, p: F.struct(
            p.alias("at"), (s["n"] + F.least(F.lit(WINDOW).cast("bigint"), p - s["at"])).alias("n")), lambda s: s["n"])

    hashed = F.struct(F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"), low.alias("low"))
    return _bind(F.struct(F.sort_array(_bind(hashed, runs)).alias("runs"), low.alias("low")), covered)


def measures(text: Column) -> dict[str, Column]:
    """The numbers the rules look at. NULL counts as an empty text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    long = lambda c: c.cast("bigint")
    # One pass over the text leaves few characters to count.
    telling = F.regexp_replace(text, f"[^{SYMBOLS}{MARKS}\\p{{Lu}}]+", "")
    count = lambda characters: long(F.length(telling) - F.length(_without(telling, characters)))
    return {
        "n_words": long(F.size(words)),
        "word_chars": long(F.length(F.array_join(words, ""))),
        "n_symbols": count(SYMBOLS),
        "n_dup_lines": long(_bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))),
        "n_repeat_words": long(repeated_words(words)),
        "n_lines": long(F.size(lines)),
        "n_capitals": long(F.length(_without(telling, SYMBOLS + MARKS))),
        "n_marks": count(MARKS),
    }


def votes() -> dict[str, Column]:
    """Per rule 1 (good), 0 (bad) or NULL (abstains), over the columns of ``measures``."""
    share = lambda part, of: F.col(part) / F.greatest(F.col(of), F.lit(1))
    rule = lambda good, bad: F.when(bad, 0).when(good, 1)
    symbols, capitals, marks = share("n_symbols", "word_chars"), share("n_capitals", "word_chars"), share("n_marks", "n_words")
    repeats, copies, length = share("n_repeat_words", "n_words"), share("n_dup_lines", "n_lines"), share("word_chars", "n_words")
    # Properties that go together are one rule: the estimate takes rules to err independently.
    return {
        "symbols": rule(symbols <= 0.02, symbols >= 0.08),
        "repetition": rule((repeats <= 0.15) & (copies <= 0.1), (repeats >= 0.4) | ((copies >= 0.4) & (F.col("n_lines") > 2))),
        "shouting": rule((capitals <= 0.15) & (marks <= 0.1), (capitals >= 0.5) | (marks >= 0.5)),
        "word_length": rule(length.between(3, 9), (length < 2) | (length > 14)),
    }


@dataclass
class RuleModel:
    """What the rules are worth. Documents are good or have one fault, which one of the rules looks for.

    Per rule: ``fault`` is the share of documents with its fault, and ``alarm`` how often it accuses others.
    """

    fault: dict[str, float]
    alarm: dict[str, float]

    def odds(self, name: str) -> dict[int | None, float]:
        """Per vote of a rule, how much likelier its fault is than a good document."""
        prior = self.fault[name] / (1 - sum(self.fault.values()))
        alarm = self.alarm[name]
        return {0: prior * HIT / alarm, 1: prior * (1 - HIT) / (1 - alarm), None: prior}

    def probability(self, rules: dict[str, Column]) -> Column:
        """Posterior probability that a document is good."""
        against = F.lit(0.0)
        for name in self.fault:
            odds = self.odds(name)
            against = against + F.when(rules[name] == 0, odds[0]).when(rules[name] == 1, odds[1]).otherwise(odds[None])
        return 1 / (1 + against)


def estimate(patterns: list[tuple[tuple[int | None, ...], int]], names: list[str], rounds: int = 500) -> RuleModel:
    """Expectation-maximisation over vote patterns and their counts.

    There are at most ``3 ** rules`` patterns, whatever the size of the corpus. A rule that errs accuses
    documents with other faults as often as good ones, and that is what tells errors from faults. Where votes
    say little, a rule counts as seen to accuse one of 200 documents wrongly.
    """
    model = RuleModel(dict.fromkeys(names, 0.05), dict.fromkeys(names, 0.005))
    total = sum(count for _, count in patterns)
    for _ in range(rounds):
        odds = [model.odds(name) for name in names]
        share, alarms, others = ([0.0] * len(names) for _ in range(3))
        for pattern, count in patterns:
            against = [of[vote] for of, vote in zip(odds, pattern)]
            for i, vote in enumerate(pattern):
                mine = count * against[i] / (1 + sum(against))
                share[i] += mine
                if vote is not None:
                    others[i] += count - mine
                    alarms[i] += (count - mine) * (1 - vote)
        model = RuleModel({n: (x + 1) / (total + 20) for n, x in zip(names, share)},
                          {n: (x + 1) / (y + 200) for n, x, y in zip(names, alarms, others)})
    return model


def fit_rules(measured: DataFrame) -> RuleModel:
    rules = votes()
    counts = measured.groupBy(*[v.alias(n) for n, v in rules.items()]).count().collect()
    return estimate([(tuple(row[:-1]), row[-1]) for row in counts], list(rules))


def base_failed() -> Column:
    """Too short, or mostly repetition: rejected whatever the votes say."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def rate_quality(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, the measures, ``base_failed``, ``probability`` of being good, and ``kept``.

    One row per input row; other columns are ignored. NULL and empty texts fail the base rules. An empty
    table gives an empty result.
    """
    measured = materialize(documents.select(
        F.col("doc_id").cast("bigint"), *[c.alias(n) for n, c in measures(F.col("text")).items()]))
    probability = fit_rules(measured).probability(votes())
    return (measured.withColumn("base_failed", base_failed()).withColumn("probability", probability)
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= threshold)))


def keep_good(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows whose text passes, with their columns unchanged; any column names are allowed."""
    names = measures(F.lit(""))
    measured = documents.select(F.struct("*").alias("_row"), *[c.alias(n) for n, c in measures(F.col("text")).items()])
    model = fit_rules(measured.select(*names))
    return (measured.where(~base_failed() & (model.probability(votes()) >= threshold)).select("_row.*"))
