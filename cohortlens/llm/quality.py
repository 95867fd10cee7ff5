"""Quality rules: text statistics, fixed limits, and a learned decision list.

The list is grown by sequential covering. A rule is a conjunction of thresholds on
text statistics; conditions are added while they separate labelled low-quality rows
better, then the last ones are dropped while held-back rows say so. Rules come out
as one ordered Spark conditional expression that anyone can read.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import column
from cohortlens.llm.mixing import SPACE
from cohortlens.session import checkpoint_root

WINDOW_WORDS = 8

#: Labelled rows that rules are learned from, at most, about.
LABELLED_ROWS = 20_000

#: Thresholds tried for each statistic, about.
THRESHOLDS = 24
MOST_RULES = 6
MOST_CONDITIONS = 3

#: A rule must be right this often on rows that it was not grown on.
LEAST_PRECISION = 0.95

#: Statistics that rules may use, as ratios that do not depend on the text's length.
FEATURES = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "stutter": "n_stutters / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "sentence_marks": "n_marks / greatest(n_words, 1)",
}


def bind(value: Column, body) -> Column:
    """``body(value)`` with value computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside windows of WINDOW_WORDS words that occur twice or more in the array."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))

    def covered(hashes: Column) -> Column:
        # Each hash carries its position in its low bits, so sorting puts equal windows side by side.
        width = F.length(F.bin(F.size(hashes)))
        return bind(width, lambda bits: bind(F.sort_array(F.transform(hashes, lambda h, i: _high(h, bits) + i)), lambda marked: positions(marked, bits)))

    def positions(marked: Column, bits: Column) -> Column:
        def twin(value: Column, i: Column) -> Column:
            same = lambda other: F.coalesce(_high(F.get(marked, other), bits) == _high(value, bits), F.lit(False))
            return same(i - 1) | same(i + 1)

        found = F.transform(F.filter(marked, twin), lambda value: value - _high(value, bits))
        return bind(F.sort_array(found), total)

    def total(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, b: a + b)

    none = F.lit(0).cast("long")
    counted = bind(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), none).otherwise(covered(hashes)))
    return F.when(F.size(words) < WINDOW_WORDS, none).otherwise(counted)


def _high(value: Column, bits: Column) -> Column:
    """The value with its lowest ``bits`` bits cleared."""
    return F.call_function("shiftleft", F.call_function("shiftright", value, bits), bits)


def text_statistics(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ...) of every whole text.

    Words end at ASCII white space. A null text counts as empty; all counts of an empty
    text are 0. Repeated rows and null ids stay.
    """
    whole = F.coalesce(column(text), F.lit(""))
    kept = lambda characters: F.length(F.regexp_replace(whole, f"[^{characters}]+", "")).cast("long")
    words = F.filter(F.split(whole, f"[{SPACE}]+"), lambda word: word != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    of_words = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.size(F.filter(w, lambda word, i: F.coalesce(F.get(w, i - 1) == word, F.lit(False)))).cast("long").alias("n_stutters"),
        _repeated_words(w).alias("n_repeat_words"),
    )
    of_lines = lambda l: F.struct(F.size(l).cast("long").alias("n_lines"), (F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("n_dup_lines"))
    return df.select(
        column(doc_id).alias("doc_id"),
        bind(words, of_words).alias("words"),
        bind(lines, of_lines).alias("lines"),
        kept("#*$%&|<>").alias("n_symbols"),
        kept(r"\p{Lu}").alias("n_capitals"),
        kept("!?").alias("n_marks"),
    ).select("doc_id", "words.*", "lines.*", "n_symbols", "n_capitals", "n_marks")


def base_failed() -> Column:
    """Too short, or more than 30% of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def labelled_sample(labels: DataFrame) -> DataFrame:
    """(doc_id, quality) of about ``LABELLED_ROWS`` labelled rows at most, chosen by a hash of the id."""
    labels = labels.where("doc_id is not null and quality is not null")
    known = labels.count()
    chance = F.pmod(F.xxhash64(F.lit("labelled"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return labels.where(chance < LABELLED_ROWS / max(known, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))


def learn_rules(statistics: DataFrame, labels: DataFrame) -> list[str]:
    """Conditions on ``FEATURES``, in order, under which a row is of low quality.

    ``labels(doc_id, quality)`` marks rows 1 or 0; null labels are left out, and with no
    row marked 0 there are no rules. At most about ``LABELLED_ROWS`` labelled rows are
    used, chosen by a hash of the id. Only counts by threshold reach the driver.
    """
    checkpoint_root(statistics.sparkSession)
    rows = statistics.join(labelled_sample(labels), "doc_id").where(~base_failed())
    rows = rows.select((F.col("quality") == 0).alias("bad"), (F.pmod(F.xxhash64(F.lit("held"), "doc_id"), F.lit(3)) == 0).alias("held"), *(F.expr(f"double({e})").alias(n) for n, e in FEATURES.items())).checkpoint()

    # Thresholds lie halfway between neighbouring quantiles of good and of bad rows, extremes included.
    shares = [i / (THRESHOLDS // 2) for i in range(THRESHOLDS // 2 + 1)]
    sides = rows.groupBy("bad").agg(*(F.percentile_approx(name, shares, 1000).alias(name) for name in FEATURES)).collect()
    quantiles = {name: sorted({cut for row in sides for cut in row[name]}) for name in FEATURES}
    thresholds = {name: [round((a + b) / 2, 6) for a, b in zip(cuts, cuts[1:])] for name, cuts in quantiles.items()}
    # Each row as the number of thresholds that each of its statistics reaches.
    reached = [reduce(Column.__add__, [(F.col(name) >= cut).cast("int") for cut in cuts], F.lit(0)).alias(name) for name, cuts in thresholds.items()]
    binned = rows.select("bad", "held", *reached).checkpoint()

    rules: list[str] = []
    left = F.lit(True)
    for _ in range(MOST_RULES if len(sides) == 2 else 0):
        conditions = _grow(binned.where(left & ~F.col("held")))
        conditions = _prune(binned.where(left & F.col("held")), conditions)
        if not conditions:
            break
        left = left & ~_all(conditions)
        rules.append(" and ".join(f"{FEATURES[name]} {'>=' if above else '<'} {thresholds[name][at - 1]}" for name, above, at in conditions))
    return rules


Condition = tuple[str, bool, int]


def _all(conditions: list[Condition]) -> Column:
    """Rows that reach (or do not reach) the numbered threshold in each condition."""
    tests = [(F.col(name) >= at) if above else (F.col(name) < at) for name, above, at in conditions]
    return reduce(Column.__and__, tests, F.lit(True))


def _grow(rows: DataFrame) -> list[Condition]:
    """Adds the condition of most information gain until only bad rows are left."""
    conditions: list[Condition] = []
    while len(conditions) < MOST_CONDITIONS:
        pairs = F.array(*(F.struct(F.lit(name).alias("name"), F.col(name).alias("at")) for name in FEATURES))
        counts = rows.where(_all(conditions)).select("bad", F.explode(pairs).alias("pair")).groupBy("pair.name", "pair.at").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()
        one = [row for row in counts if row["name"] == next(iter(FEATURES))]
        bad, good = sum(row["bad"] for row in one), sum(row["good"] for row in one)
        if not bad or not good:
            break
        best, most = None, 0.0
        for name in FEATURES:
            own = {row["at"]: (row["bad"], row["good"]) for row in counts if row["name"] == name}
            for at in range(1, max(own) + 1):
                high = [sum(n[i] for b, n in own.items() if b >= at) for i in (0, 1)]
                for above, (b, g) in ((True, high), (False, (bad - high[0], good - high[1]))):
                    gain = b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good))) if b else 0.0
                    if gain > most:
                        best, most = (name, above, at), gain
        if best is None:
            break
        conditions.append(best)
    return conditions


def _prune(held: DataFrame, conditions: list[Condition]) -> list[Condition]:
    """The shortest run of first conditions that does best on held-back rows; none if it is not right enough."""
    if not conditions:
        return []
    tests = []
    for n in range(1, len(conditions) + 1):
        tests += [F.count_if(_all(conditions[:n]) & F.col("bad")), F.count_if(_all(conditions[:n]) & ~F.col("bad"))]
    counts = held.agg(*tests).first()
    worth = [(counts[2 * i] - counts[2 * i + 1]) / max(1, counts[2 * i] + counts[2 * i + 1]) for i in range(len(conditions))]
    at = worth.index(max(worth))
    bad, good = counts[2 * at], counts[2 * at + 1]
    return conditions[: at + 1] if bad and bad >= LEAST_PRECISION * (bad + good) else []


def verdict(rules: list[str]) -> Column:
    """True if a row is kept: it meets the fixed limits and no rule matches, tried in order."""
    tests = F.when(base_failed(), F.lit(False))
    for rule in rules:
        tests = tests.when(F.expr(rule), F.lit(False))
    return tests.otherwise(F.lit(True))


def judge_documents(df: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The statistics of every row of ``df`` with base_failed and kept.

    Texts are read once: their statistics are stored before rules are learned.
    """
    checkpoint_root(df.sparkSession)
    statistics = text_statistics(df, doc_id, text).checkpoint()
    rules = learn_rules(statistics, labels)
    return statistics.withColumns({"base_failed": base_failed(), "kept": verdict(rules)})


def keep_good(df: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` that are kept, each judged by itself, whatever its id."""
    checkpoint_root(df.sparkSession)
    sample = labelled_sample(labels).checkpoint()
    labelled = df.join(sample.select(F.col("doc_id").alias("__labelled")), column(doc_id) == F.col("__labelled"), "left_semi")
    rules = learn_rules(text_statistics(labelled, doc_id, text), sample)
    rows = df.select(F.struct(*map(column, df.columns)).alias("row"), column(text).alias("text"))
    # The row number keeps Spark from moving the test below the statistics, where each mention would compute them anew.
    judged = text_statistics(rows, "row", "text").withColumn("number", F.monotonically_increasing_id())
    return judged.where(verdict(rules) & (F.col("number") >= 0)).select("doc_id.*")
