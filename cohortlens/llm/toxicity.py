"""Toxicity by weak supervision.

Many voters (insults, word beginnings learned from labelled rows, patterns of shouting
and masked swearing) say "toxic" or nothing. A generative label model estimates from
the votes alone how often each voter is right and which voters repeat each other. Its
posterior labels train a linear classifier that scores every text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import column, with_computed
from cohortlens.session import checkpoint_root

#: Insults that vote in every corpus; more are learned from labelled rows.
INSULTS = (
    "bastard bitch clown cretin disgusting dumb dumbass filth garbage hate idiot imbecile loser moron pathetic pig "
    "rubbish scum shit slut stupid trash ugly vermin whore worthless "
    "abschaum arschloch blödmann dumm hurensohn idiotin schlampe wichser "
    "connard crétin débile imbécile merde ordure salaud salope "
    "asqueroso basura cabrón estúpido gilipollas idiota imbécil mierda puta"
).split()

#: Labelled rows that the voters and the classifier are learned from, at most, about.
LABELLED_ROWS = 10_000

#: Word beginnings added to the lexicon, at most; each stands in this share of the toxic rows and in
#: this many, and so many times as often in toxic rows as in others.
LEARNED_WORDS = 200
LEAST_SHARE = 0.005
LEAST_ROWS = 5
LEAST_RATIO = 40
BEGINNING_LETTERS = range(4, 9)

MASKED = re.compile(r"[a-z][*@$#]{1,4}[a-z]")
#: Voters that labelled rows show to be right less often are left out, and the label model takes
#: the others to be right at least this often.
LEAST_RIGHT = 0.8
PATTERNS = ("shouting", "exclamations", "masked letters")


class Voters:
    """The votes of all patterns and lexicon entries on a text.

    An entry is a word, marked by a final ``$``, or the beginning of words.
    """

    def __init__(self, words: tuple[str, ...]):
        self.words = words
        self.automaton = ahocorasick.Automaton()
        for i, word in enumerate(words):
            self.automaton.add_word(word.rstrip("$"), (i + len(PATTERNS), len(word.rstrip("$")), word.endswith("$")))
        self.automaton.make_automaton()

    def votes(self, text: str) -> list[int]:
        """Numbers of the voters that speak, in order."""
        lower = text.lower()
        found = {0} if text.isupper() else set()
        if "!!!" in text:
            found.add(1)
        if MASKED.search(lower):
            found.add(2)
        for end, (voter, length, whole) in self.automaton.iter(lower):
            begins = end < length or not lower[end - length].isalpha()
            if begins and not (whole and lower[end + 1 : end + 2].isalpha()):
                found.add(voter)
        return sorted(found)


@lru_cache(maxsize=2)
def _voters(words: tuple[str, ...]) -> Voters:
    return Voters(words)


def label_model(votes: np.ndarray, weights: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """The probability that each row is toxic, from 0/1 votes (rows x voters) and the share of toxic rows.

    Each voter speaks with one rate on toxic and another on clean rows; silence says
    nothing. Where voters speak together that do so more often than those rates explain,
    they count as parts of one voter.
    """
    posterior = np.clip(1 - 0.2 ** votes.sum(axis=1), 0.02, 0.98)
    for _ in range(rounds):
        toxic, clean = weights * posterior, weights * (1 - posterior)
        rate = [(side @ votes + 0.1) / (side.sum() + 1.0) for side in (toxic, clean)]
        rate[1] = np.minimum(rate[1], rate[0] * prior / (1 - prior) * (1 - LEAST_RIGHT) / LEAST_RIGHT)
        residual = votes - np.outer(posterior, rate[0]) - np.outer(1 - posterior, rate[1])
        cover = (residual * weights[:, None]).T @ residual
        spread = np.sqrt(np.maximum(np.diag(cover), 1e-9))
        related = np.clip(cover / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(related, 0)
        speaks = np.log(rate[0] / rate[1]) * votes / (1 + votes @ related)
        odds = np.log(prior / (1 - prior)) + speaks.sum(axis=1)
        updated = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(updated - posterior).max() < 1e-5:
            return updated
        posterior = updated
    return posterior


def fit_linear(inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 0.1, steps: int = 30) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps; the last coefficient is the intercept."""
    inputs = np.hstack([inputs, np.ones((len(inputs), 1))])
    shrink = np.full(inputs.shape[1], penalty)
    shrink[-1] = 1e-3
    coefficients = np.zeros(inputs.shape[1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ coefficients, -30, 30)))
        slope = inputs.T @ (weights * (guess - labels)) + shrink * coefficients
        curve = (inputs * (weights * guess * (1 - guess))[:, None]).T @ inputs + np.diag(shrink)
        step = np.linalg.solve(curve, slope)
        coefficients -= step
        if np.abs(step).max() < 1e-6:
            break
    return coefficients


def _learned_words(rows: DataFrame) -> list[str]:
    """Beginnings of words that are far more frequent in rows labelled toxic than in others."""
    counts = rows.groupBy().agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).first()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{4,})"), F.lit(1)))
    lengths = F.array(*map(F.lit, BEGINNING_LETTERS))
    beginnings = F.array_distinct(F.flatten(F.transform(words, lambda word: F.transform(lengths, lambda n: F.left(word, n)))))
    spoken = rows.select("toxic", F.explode(beginnings).alias("word"))
    in_toxic = spoken.where("toxic = 1").groupBy("word").agg(F.count("*").alias("in_toxic"))
    in_toxic = in_toxic.where(F.col("in_toxic") >= max(LEAST_ROWS, LEAST_SHARE * counts.toxic))
    in_clean = spoken.where("toxic = 0").join(in_toxic.select("word"), "word", "left_semi").groupBy("word").agg(F.count("*").alias("in_clean"))
    ratio = (F.col("in_toxic") / float(counts.toxic + 1)) / ((F.coalesce("in_clean", F.lit(0)) + 0.5) / float(counts.clean + 1))
    found = (
        in_toxic.join(in_clean, "word", "left")
        .withColumn("ratio", ratio)
        .where(F.col("ratio") > LEAST_RATIO)
        .orderBy(F.desc(F.col("in_toxic") * F.log("ratio")), F.desc(F.length("word")), "word")
        .limit(10 * LEARNED_WORDS)
    )
    learned: list[str] = []
    for row in found.collect():
        if not any(row.word.startswith(word) or word.startswith(row.word) for word in learned):
            learned.append(row.word)
    return learned[:LEARNED_WORDS]


def score_toxicity(df: DataFrame, labels: DataFrame, may_learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) of every row of ``df``; the score is between 0 and 1, higher for toxic texts.

    Labels ``labels(doc_id, toxic)`` are read only where ``may_learn``, a condition on
    doc_id, holds; null labels are left out. They extend the lexicon and set the share
    of toxic rows; without any, the built-in words vote alone. About ``LABELLED_ROWS``
    labelled rows at most are used. Null texts count as empty and get the score of a
    text on which no voter speaks. Repeated rows and null ids stay.
    """
    checkpoint_root(df.sparkSession)
    texts = df.select(column(doc_id).alias("doc_id"), F.coalesce(column(text), F.lit("")).alias("text"))
    usable = labels.where(may_learn & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    chance = F.pmod(F.xxhash64(F.lit("labelled"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = usable.where(chance < LABELLED_ROWS / max(usable.count(), 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = texts.join(sample, "doc_id").checkpoint()
    learned = _learned_words(rows)
    words = (*learned, *(f"{word}$" for word in INSULTS if not any(word.startswith(start) for start in learned)))

    def vote(texts: pa.Array):
        return [pa.array([_voters(words).votes(value) for value in texts.to_pylist()], pa.list_(pa.int32()))]

    patterns = with_computed(rows, ["text"], "votes array<int>", vote, keep=["toxic"]).groupBy("votes").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect()
    voters = len(PATTERNS) + len(words)
    votes = np.zeros((len(patterns), voters))
    for i, row in enumerate(patterns):
        votes[i, row.votes] = 1
    weights, toxic = (np.array([row[name] for row in patterns], float) for name in ("n", "toxic"))
    right = toxic @ votes + 1 >= LEAST_RIGHT * (weights @ votes + 1)
    # One row without votes, and one for each lexicon entry alone, stand for what no labelled row shows.
    votes = np.vstack([votes, np.zeros(voters), np.eye(voters)[len(PATTERNS) :]]) * right
    prior = float(np.clip((toxic.sum() + 0.1) / (weights.sum() + 1), 1e-3, 0.4))
    weights = np.concatenate([weights, np.ones(len(votes) - len(weights))])
    coefficients = fit_linear(votes, label_model(votes, weights, prior), weights)

    def score(texts: pa.Array):
        sums = [coefficients[_voters(words).votes(value)].sum() + coefficients[-1] for value in texts.to_pylist()]
        return [pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, np.float64), -30, 30))))]

    return with_computed(texts, ["text"], "score double", score, keep=["doc_id"])
