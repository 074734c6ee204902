"""Toxicity scores from a weighted finite-state grammar of clauses.

A lexical transducer turns words into tags: insult, threat, target, negation,
reported speech.  Four small transducers then rewrite the tag sequence of each
clause.  They find threats against someone and insults aimed at someone, and
set apart what is denied and what is only reported.  They are composed into
one machine, which reads each text once and gives each clause its gravest match.
Clauses are scored, not words: more insults in one clause change nothing.

Labelled texts supply the weight of each kind of clause, and further insults in
any language: whole words and stems.  Whatever the labels say, a denied or
reported insult never weighs more than an asserted one, and that never more than
one aimed at someone or a threat.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.rows import whole_text
from tidewater.llm.worker_state import kept_in_worker

# Tags of words.  A clause is a run of words between punctuation marks.
INSULT, THREAT, TARGET, DENIAL, REPORT, WORD, BREAK = "IKYNR-."
# Tags of matches, besides a plain INSULT.
THREATENED, AIMED, DENIED, REPORTED = "TDnr"
MATCHES = INSULT + AIMED + THREATENED + DENIED + REPORTED
#: The match that a clause is counted for, if it has several, is the first of these.
GRAVEST = THREATENED + AIMED + INSULT + DENIED + REPORTED
#: Weights are sums of steps that are never negative; each row names the kinds of match that take part in a step.
STEPS = (MATCHES, INSULT + AIMED + THREATENED, AIMED + THREATENED, THREATENED)

#: Words of each tag.
LEXICON: Mapping[str, str] = {
    INSULT: """idiot idiots idiotic moron morons moronic stupid scum trash worthless pathetic disgusting clown
        loser losers imbecile cretin dumbass bastard bastards asshole assholes bitch whore slut vermin filth
        filthy parasite parasites subhuman degenerate dimwit halfwit retard retarded""",
    THREAT: "kill murder hurt beat stab shoot strangle burn destroy hang crush rape torture",
    TARGET: "you your yours u he him his she her hers they them their theirs",
    DENIAL: "not no never nobody isn't aren't wasn't weren't don't doesn't didn't without",
    REPORT: "said says say called calls wrote writes claimed claims quoted quotes alleged reported according",
}
#: Shortest and longest insult stems to learn, in letters.
STEM_LETTERS = (4, 7)
#: A learnt stem begins at least so many different words that only toxic texts hold,
#: and so many times the share of them that it has of the words of clean texts.
STEM_WORDS = 10
STEM_LIFT = 20.0
#: A learnt word stands in so many times the share of toxic texts that it has of clean ones.
WORD_LIFT = 35.0
#: Weights are fitted on texts whose own words were left out; texts are dealt to so many parts for that.
FIT_PARTS = 4
#: Labelled texts used to fit a grammar.
FIT_TOXIC, FIT_CLEAN = 3000, 9000
TAGGED_PIECES = 150_000
#: Letters, and numbers other than decimal digits: the words of PARTS, in Java's syntax.
WORDS = r"[\p{L}\p{Nl}\p{No}]+(?:'[\p{L}\p{Nl}\p{No}]+)*"
PARTS = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)*|[.!?;:,()\"\n]+")


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer over tags; a missing arc copies its tag and keeps its state."""

    arcs: Mapping[tuple[int, str], tuple[int, str]]

    def step(self, state: int, tag: str) -> tuple[int, str]:
        return self.arcs.get((state, tag), (state, tag))


def nearby(trigger: str, reach: int, rewrite: Mapping[str, str]) -> Transducer:
    """Rewrite tags that follow ``trigger`` within ``reach`` words of the same clause."""
    tags = {*LEXICON, *MATCHES, WORD}
    arcs: dict[tuple[int, str], tuple[int, str]] = {}
    for left in range(reach + 1):
        for tag in tags:
            arcs[left, tag] = max(0, left - 1), rewrite.get(tag, tag) if left else tag
        arcs[left, trigger] = reach, trigger
        arcs[left, BREAK] = 0, BREAK
    return Transducer(arcs)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that feeds the output of ``first`` to ``second``."""
    tags = {*LEXICON, *MATCHES, WORD, BREAK}
    number, arcs, open_ = {(0, 0): 0}, {}, [(0, 0)]
    while open_:
        a, b = open_.pop()
        for tag in tags:
            next_a, middle = first.step(a, tag)
            next_b, out = second.step(b, middle)
            if (next_a, next_b) not in number:
                number[next_a, next_b] = len(number)
                open_.append((next_a, next_b))
            arcs[number[a, b], tag] = number[next_a, next_b], out
    return Transducer(arcs)


@lru_cache(maxsize=1)
def clause_grammar() -> Transducer:
    grammar = nearby(THREAT, 3, {TARGET: THREATENED})
    for part in (
        nearby(TARGET, 4, {INSULT: AIMED}),
        nearby(DENIAL, 3, dict.fromkeys(INSULT + AIMED + THREATENED, DENIED)),
        nearby(REPORT, 6, dict.fromkeys(INSULT + AIMED + THREATENED, REPORTED)),
    ):
        grammar = compose(grammar, part)
    return grammar


@dataclass(frozen=True)
class ToxicityModel:
    """Learnt insult stems, the weight of each kind of clause in MATCHES, the bias, and learnt insults."""

    stems: frozenset[str] = frozenset()
    weights: tuple[float, ...] = (2.0, 3.0, 3.0, 0.5, 0.5)
    bias: float = -3.0
    words: frozenset[str] = frozenset()


def tagger(stems: frozenset[str], words: frozenset[str]):
    """The lexical transducer of this Python worker."""
    return kept_in_worker(("toxicity", stems, words), lambda: new_tagger(stems, words))


def new_tagger(stems: frozenset[str], words: frozenset[str]):
    """The lexical transducer: tags of a piece of text between white space."""
    known = {word: tag for tag, words in LEXICON.items() for word in words.split()}
    lengths = sorted({len(s) for s in stems})

    def tag(part: str) -> str:
        if not part[0].isalpha():
            return BREAK
        return known.get(part) or (INSULT if part in words or any(part[:n] in stems for n in lengths) else WORD)

    @lru_cache(maxsize=TAGGED_PIECES)
    def tags(piece: str) -> str:
        return "".join(map(tag, PARTS.findall(piece.lower().replace("’", "'"))))

    return tags


def match_counts(text: str, stems: frozenset[str] = frozenset(), words: frozenset[str] = frozenset()) -> list[int]:
    """Number of clauses of each kind in MATCHES, by their gravest match."""
    tags = "".join(map(tagger(stems, words), text.split()))
    if INSULT not in tags and THREAT not in tags:
        return [0] * len(MATCHES)
    arcs, state, found = clause_grammar().arcs, 0, []
    for tag in tags:
        state, out = arcs[state, tag]
        found.append(out)
    clauses = [next((match for match in GRAVEST if match in clause), "") for clause in "".join(found).split(BREAK)]
    return [clauses.count(match) for match in MATCHES]


def clause_features(text: Column, stems: frozenset[str], words: frozenset[str]) -> Column:
    """``array<double>``: log(1 + clauses) of each kind in MATCHES."""

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        counts = [match_counts(t.as_py() or "", stems, words) for t in texts]
        return pa.array(np.log1p(np.array(counts, dtype=float).reshape(-1, len(MATCHES))).tolist(), pa.list_(pa.float64()))

    return features(text)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that ``text`` is toxic; null is read as the empty text."""
    matches = clause_features(text, model.stems, model.words)
    terms = F.zip_with(matches, F.array(*map(F.lit, model.weights)), lambda x, w: x * w)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-F.aggregate(terms, F.lit(model.bias), lambda total, x: total + x)))


def labelled_sample(docs: DataFrame, labels: DataFrame, toxic: int, clean: int) -> DataFrame:
    """``text`` and ``toxic`` of at most ``toxic`` and ``clean`` labelled texts, the first in order of a hash.

    ``labels`` holds ``doc_id`` and ``toxic``; null labels are left out.  Only
    ids are sorted, and only that bounded list of ids is broadcast.
    """
    order = F.xxhash64("doc_id")
    chosen = (
        labels.filter("toxic = 1").orderBy(order).limit(toxic).unionByName(labels.filter("toxic = 0").orderBy(order).limit(clean))
    )
    return docs.join(F.broadcast(chosen), "doc_id").select(whole_text("text").alias("text"), "toxic")


def learn_stems(sample: DataFrame) -> frozenset[str]:
    """Insult stems: beginnings shared by many different words of toxic texts and hardly any of clean ones.

    Different words are counted, not occurrences, so copies of a text add nothing.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}{{{STEM_LETTERS[0]},}}"), F.lit(0))
    by_word = (
        sample.select(F.explode(F.array_distinct(words)).alias("word"), "toxic")
        .groupBy("word")
        .agg(F.min("toxic").alias("toxic"))
        .filter("word is not null")
    )
    words_of = {r["toxic"]: r["count"] for r in by_word.groupBy("toxic").count().collect()}
    ratio = STEM_LIFT * words_of.get(1, 0) / max(1, words_of.get(0, 0))
    lengths = F.filter(
        F.array(*map(F.lit, range(STEM_LETTERS[0], STEM_LETTERS[1] + 1))), lambda n: n <= F.length("word")
    )
    found = (
        by_word.select("word", "toxic", F.explode(lengths).alias("n"))
        .groupBy(F.expr("left(word, n)").alias("stem"))
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .filter((F.col("toxic") >= STEM_WORDS) & (F.col("toxic") >= ratio * F.col("clean")))
        .collect()
    )
    stems = {row["stem"] for row in found}
    return frozenset(s for s in stems if not any(s[:n] in stems for n in range(STEM_LETTERS[0], len(s))))


def learn_words(sample: DataFrame) -> list[frozenset[str]]:
    """Insults: words that a far larger share of toxic texts than of clean ones holds.

    The first set is learnt from all texts, the others without the texts of
    each ``part`` in turn.  Different texts are counted, one added to each
    count, so copies add nothing and a few texts alone prove nothing.
    """
    texts = sample.distinct()
    totals = {(r["toxic"], r["part"]): r["count"] for r in texts.groupBy("toxic", "part").count().collect()}

    def learnt(left_out: int) -> Column:
        def share(label: int) -> Column:
            total = sum(n for (toxic, part), n in totals.items() if toxic == label and part != left_out)
            return (F.count_if((F.col("toxic") == label) & (F.col("part") != left_out)) + 1) / F.lit(total + 2)

        return share(1) >= WORD_LIFT * share(0)

    words = F.regexp_extract_all(F.translate(F.lower("text"), "’", "'"), F.lit(WORDS), F.lit(0))
    found = (
        texts.select(F.explode(F.array_distinct(words)).alias("word"), "toxic", "part")
        .groupBy("word")
        .agg(F.array(*map(learnt, range(-1, FIT_PARTS))).alias("learnt"))
        .filter(F.array_contains("learnt", True))
        .collect()
    )
    return [frozenset(r["word"] for r in found if r["learnt"][k]) for k in range(FIT_PARTS + 1)]


def logistic_fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights, the bias last, of a logistic regression, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
    return w


def ordered_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of the kinds in MATCHES, and the bias last, in the order that STEPS lays down."""
    steps = np.array([[match in step for match in MATCHES] for step in STEPS], dtype=float)
    while True:
        w = logistic_fit(x @ steps.T, y)
        if not len(steps) or w[:-1].min() >= 0:
            return np.append(w[:-1] @ steps, w[-1])
        steps = np.delete(steps, int(w[:-1].argmin()), axis=0)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_toxic: int = FIT_TOXIC, max_clean: int = FIT_CLEAN
) -> ToxicityModel:
    """Learn stems, words and weights from at most ``max_toxic`` and ``max_clean`` labelled texts.

    ``docs`` holds ``doc_id`` and ``text``, ``labels`` holds ``doc_id`` and
    ``toxic`` (0 or 1; others are ignored).  Without texts of both labels, the
    built-in lexicon and weights are used.
    """
    labels = labels.select("doc_id", "toxic").filter("doc_id is not null and toxic in (0, 1)")
    part = F.pmod(F.xxhash64("text"), F.lit(FIT_PARTS)).cast("int").alias("part")
    sample = labelled_sample(docs.select("doc_id", "text"), labels, max_toxic, max_clean).select("*", part).checkpoint()
    totals, taken = ({r["toxic"]: r["count"] for r in df.groupBy("toxic").count().collect()} for df in (labels, sample))
    if not (taken.get(0) and taken.get(1)):
        return ToxicityModel()
    stems = learn_stems(sample)
    words, *without = learn_words(sample)
    # Words learnt from a text always match it, which says nothing about new texts.
    rows = [
        row
        for k, others in enumerate(without)
        for row in sample.filter(F.col("part") == k).select(clause_features(F.col("text"), stems, others).alias("x"), "toxic").collect()
    ]
    w = ordered_fit(np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows], dtype=float))
    # The sample holds toxic texts more often than the labels do.
    bias = w[-1] + math.log(totals[1] / taken[1]) - math.log(totals[0] / taken[0])
    return ToxicityModel(stems, tuple(float(v) for v in w[:-1]), float(bias), words)
