"""Scores documents for abuse by a lexicon learned from labels, matched through misspellings.

The lexicon holds the words, and the stems of words, that labelled abusive documents use more often than
others, each weighed by how much more often. It is kept as a trie. A word of a text meets it through a Levenshtein automaton: trie and automaton
are walked together, so that only terms within one edit are ever reached. Each match is weighed by the
words around it: inside quotation marks or next to a reporting word it is likely quoted, not meant.
The total is turned into a probability by a logistic curve fitted on labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.samples import labelled_sample

WORD = re.compile(r"[^\W_]+(?:[@$!*]+[^\W_]+)*")
STEMS = range(4, 8)
# Abusive texts that must use a term, and the log-odds that count as a weight of 1.
MIN_TEXTS, WEIGHT_UNIT = 3, 3.0
FUZZY_LENGTH = 5
CONTEXT = 4
MEANT, MISSPELLED, QUOTED = 1.0, 0.5, 0.2
QUOTES = "\"“”„«»"
REPORTING = frozenset("said says wrote writes called calls quoted quote word words term insult dit écrit sagte schrieb dijo escribió".split())


@dataclass
class Node:
    next: dict[str, Node] = field(default_factory=dict)
    weight: float = 0.0


def build_trie(terms: dict[str, float]) -> Node:
    root = Node()
    for term, weight in terms.items():
        node = root
        for letter in term:
            node = node.next.setdefault(letter, Node())
        node.weight = weight
    return root


class Automaton:
    """Accepts every string within ``edits`` insertions, deletions or substitutions of a word.

    A state is a set of (letters of the word used, edits made)."""

    def __init__(self, word: str, edits: int):
        self.word, self.edits = word, edits
        self.start = self._reach({(0, 0)})

    def _reach(self, state: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Adds what is reached by skipping letters of the word."""
        return frozenset((i + k, e + k) for i, e in state for k in range(min(self.edits - e, len(self.word) - i) + 1))

    def step(self, state: frozenset[tuple[int, int]], letter: str) -> frozenset[tuple[int, int]]:
        after = set()
        for i, e in state:
            if i < len(self.word) and self.word[i] == letter:
                after.add((i + 1, e))
            elif e < self.edits:
                after.add((i, e + 1))
                if i < len(self.word):
                    after.add((i + 1, e + 1))
        return self._reach(after)

    def accepts(self, state: frozenset[tuple[int, int]]) -> bool:
        return any(i == len(self.word) for i, _ in state)


def near_term(trie: Node, word: str, edits: int = 1) -> float:
    """Weight of the heaviest term of the trie within ``edits`` of the word, 0 without any."""
    automaton, heaviest = Automaton(word, edits), 0.0
    work = [(trie, automaton.start)]
    while work:
        node, state = work.pop()
        if node.weight > heaviest and automaton.accepts(state):
            heaviest = node.weight
        work.extend((child, after) for letter, child in node.next.items() if (after := automaton.step(state, letter)))
    return heaviest


def shortenings(word: str) -> list[str]:
    """The word, and the word without each one of its letters."""
    return [word, *(word[:i] + word[i + 1:] for i in range(len(word)))]


class Lexicon:
    """Words and stems with their weights; a plain list gives each the weight 1."""

    def __init__(self, words: dict[str, float] | list[str], stems: dict[str, float] | list[str], ordinary: frozenset[str] = frozenset()):
        self.words, self.stems = (t if isinstance(t, dict) else dict.fromkeys(t, 1.0) for t in (words, stems))
        self.ordinary = ordinary
        self.starts = tuple(self.stems)
        fuzzy = {w: n for w, n in self.words.items() if len(w) >= FUZZY_LENGTH}
        self.trie = build_trie(fuzzy)
        # One edit leaves either half of a term as it is, and makes both equal once each has lost one letter at most.
        self.heads = tuple({w[:len(w) // 2] for w in fuzzy})
        self.tails = tuple({w[len(w) // 2:] for w in fuzzy})
        self.shortened = {short for w in fuzzy for short in shortenings(w)}
        self.longest = max(map(len, fuzzy), default=0) + 1
        self.known: dict[str, float] = {}

    def listed(self, word: str) -> float:
        """Weight of the word as it is spelled: its own or that of its heaviest stem."""
        own = self.words.get(word, 0.0)
        return max(own, *(w for s, w in self.stems.items() if word.startswith(s) and word != s), 0.0) if word.startswith(self.starts) else own

    def weight(self, word: str) -> float:
        found = self.known.get(word)
        if found is None:
            found = MEANT * self.listed(word)
            if (not found and FUZZY_LENGTH - 1 <= len(word) <= self.longest and (word.startswith(self.heads) or word.endswith(self.tails))
                    and word not in self.ordinary and not self.shortened.isdisjoint(shortenings(word))):
                found = MISSPELLED * near_term(self.trie, word)
            if len(self.known) > 500_000:
                self.known.clear()
            self.known[word] = found
        return found

    def misspelled(self, text: str) -> set[str]:
        return {w for w in WORD.findall(text.lower()) if self.weight(w) and not self.listed(w)}

    def evidence(self, text: str) -> float:
        """Sum of the text's matches, each weighed by its spelling and its context."""
        lower = text.lower()
        words = WORD.findall(lower)
        known = self.known
        hits = [(i, w) for i, word in enumerate(words) if (w := known[word] if word in known else self.weight(word))]
        if not hits:
            return 0.0
        spans = [m.span() for m in WORD.finditer(lower)]
        total = 0.0
        for i, weight in hits:
            low, high = max(i - CONTEXT, 0), min(i + CONTEXT, len(words) - 1)
            before, after = lower[spans[low][0]:spans[i][0]], lower[spans[i][1]:spans[high][1] + 1]
            quoted = any(q in before for q in QUOTES) and any(q in after for q in QUOTES)
            total += weight * (QUOTED if quoted or REPORTING.intersection(words[low:i]) else 1.0)
        return total


def terms_of(text: str) -> set[str]:
    """The distinct words of a text, and their stems marked by a star."""
    words = set(WORD.findall(text.lower()))
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) > n}


def count_terms(texts: DataFrame, among: frozenset[str] | None = None) -> DataFrame:
    """In how many texts each term occurs; each task counts before anything is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                terms = terms_of(text or "")
                counts.update(terms if among is None else terms & among)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["term", "n"])

    return texts.select("text").mapInArrow(run, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


def log_odds(abusive: int, others: int, all_abusive: int, all_others: int) -> float:
    """How much likelier abusive texts use a term than others do, as smoothed log-odds."""
    return math.log((abusive + 0.5) * (all_others - others + 0.5) / ((all_abusive - abusive + 0.5) * (others + 0.5)))


def surprise(abusive: int, others: int, all_abusive: int, all_others: int) -> float:
    """Log-likelihood ratio of the term's counts against equal use by both kinds of text."""
    share, used = all_abusive / (all_abusive + all_others), abusive + others
    rest = all_abusive + all_others - used
    cells = [(abusive, used * share), (others, used * (1 - share)),
             (all_abusive - abusive, rest * share), (all_others - others, rest * (1 - share))]
    return sum(n * math.log(n / expected) for n, expected in cells if n)


def choose_terms(abusive: dict[str, int], others: dict[str, int], all_abusive: int, all_others: int) -> Lexicon:
    """Words and stems that speak for abuse, without stems that a single such word accounts for.

    Among many terms some are used unevenly by chance, so the evidence for a term has to outweigh their number."""
    chance, weights = math.log(max(len(abusive), 1)), {}
    for term, n in abusive.items():
        counts = n, others.get(term, 0), all_abusive, all_others
        if log_odds(*counts) > 0 and surprise(*counts) > chance:
            weights[term] = log_odds(*counts) / WEIGHT_UNIT
    words = {t: w for t, w in weights.items() if not t.endswith("*") and len(t) >= 3}
    single = {t[:n] for t in words for n in STEMS if len(t) > n and abusive[t] >= abusive.get(t[:n] + "*", 0) / 2}
    stems = {t[:-1]: w for t, w in weights.items() if t.endswith("*") and t[:-1] not in single}
    return Lexicon({t: w for t, w in words.items() if all(stems.get(t[:n], 0) < w for n in STEMS if len(t) > n)}, stems)


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Learns from ``text, toxic``. Only terms found in ``MIN_TEXTS`` abusive texts are looked at."""
    sizes = dict(labelled.groupBy("toxic").count().collect())
    found = {r.term: r.n for r in count_terms(labelled.where("toxic = 1")).where(F.col("n") >= MIN_TEXTS).toLocalIterator()}
    among = frozenset(found)
    others = {r.term: r.n for r in count_terms(labelled.where("toxic = 0"), among).toLocalIterator()}
    return choose_terms(found, others, sizes.get(1, 0), sizes.get(0, 0))


def ordinary_words(labelled: DataFrame, lexicon: Lexicon) -> frozenset[str]:
    """Words one edit away from a term that two or more harmless texts use: words of their own, not misspellings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for text in batch.column(0).to_pylist() for w in lexicon.misspelled(text or "")], pa.string())], ["word"])

    found = labelled.where("toxic = 0").select("text").mapInArrow(run, "word string").groupBy("word").count()
    return frozenset(r.word for r in found.where("count >= 2").collect())


def fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve over ``evidence``, lightly held towards (3, -4.5)."""
    centre = np.array([3.0, -4.5])
    beta, x = centre.copy(), np.stack([np.minimum(evidence, 4.0), np.ones(len(evidence))], axis=1)
    loss = lambda b: np.sum(np.logaddexp(0, x @ b) - toxic * (x @ b)) + 0.25 * np.sum((b - centre) ** 2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -500, 500)))
        slope = x.T @ (p - toxic) + 0.5 * (beta - centre)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.5 * np.eye(2), slope)
        # A full step can overshoot where few texts lie near the boundary.
        while loss(beta - step) > loss(beta) and np.abs(step).max() > 1e-9:
            step = step / 2
        beta = beta - step
    return max(float(beta[0]), 0.5), float(beta[1])


def score_toxicity(documents: DataFrame, labels: DataFrame, held_out: Column, sample_rows: int = 20_000,
                   threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Learns the lexicon, the ordinary words that look like its terms, and the logistic curve from at most
    ``sample_rows`` labelled documents for which ``held_out`` (over ``doc_id``) is false. NULL counts as an empty text, which gets the
    score of a text without matches. Labels of no document, and NULL labels, are ignored; without any
    labels the lexicon is empty and every score is low.
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    labelled = labelled_sample(documents, labels, "toxic", held_out, sample_rows)
    lexicon = learn_lexicon(labelled)
    lexicon = Lexicon(lexicon.words, lexicon.stems, ordinary_words(labelled, lexicon))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [lexicon.evidence(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["doc_id", "evidence"])

    # The first column is handed through: a label for the sample, else the document's id.
    weighed = lambda rows: rows.mapInArrow(weigh, "doc_id bigint, evidence double")
    known = weighed(labelled.select(F.col("toxic").cast("bigint"), "text")).toDF("toxic", "evidence").toPandas()
    slope, offset = fit_curve(known.evidence.to_numpy(float), known.toxic.to_numpy(float))
    score = 1 / (1 + F.exp(-(F.least(F.col("evidence"), F.lit(4.0)) * slope + offset)))
    return (weighed(documents.select("doc_id", "text")).select("doc_id", held_out.alias("held_out"), score.alias("score"), "evidence")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
