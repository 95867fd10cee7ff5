"""SimHash fingerprints and the groups of documents whose fingerprints nearly agree.

Fingerprints are compared only where they meet at an anchor. The anchors are the
codewords of a covering code: the 64 bits are cut into three blocks, and each
block uses the perfect binary Golay code, in which every word lies within 3 bits
of exactly one codeword. Two fingerprints at most t bits apart have a midpoint
within t/2 bits of both, and the midpoint has an anchor within the covering radius.
So it suffices to copy each fingerprint to all anchors within covering radius plus
t/2 (about 14 of 2**36 for t = 2), half of what comparing from one side only needs.
"""

from __future__ import annotations

from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.columns import column, row_key, with_computed, without
from cohortlens.llm.graph import connected_components
from cohortlens.session import checkpoint_root

HASH_SEED = 42

#: Bits of the fingerprint in each block; the code has words of 23 bits, the spare ones stay 0.
BLOCKS = (22, 21, 21)

#: Generator polynomial of the binary Golay code [23, 12].
GENERATOR = 0b101011100011

#: Anchors with more members than this compare through midpoints and not pair by pair.
CROWDED = 64


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """The SimHash of one text (unsigned): a bit is set if over half the shingles' hashes set it.

    A-Z are lower-cased; words end at ASCII white space. Fewer words than a shingle
    make one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(words_per_shingle, len(words)))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), map(b" ".join, shingles)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


@lru_cache(maxsize=1)
def _nearest() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the high 12 and low 11 bits of a word, and the error that each remainder stands for."""

    def remainder(word: int) -> int:
        for shift in range(11, -1, -1):
            if word >> (shift + 11) & 1:
                word ^= GENERATOR << shift
        return word

    high = np.array([remainder(word << 11) for word in range(1 << 12)], np.int64)
    errors = np.zeros(1 << 11, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            error = sum(1 << bit for bit in bits)
            errors[remainder(error)] = error
    return high, np.arange(1 << 11), errors


def anchors(fingerprints: np.ndarray, max_bits: int = 2) -> np.ndarray:
    """Anchors of each fingerprint, one row each; repeats within a row are -1."""
    high, low, errors = _nearest()
    flips = np.array([sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)], np.uint64)
    midpoints = fingerprints.astype(np.uint64)[:, None] ^ flips
    anchor, shift = np.zeros(midpoints.shape, np.int64), 0
    for width in BLOCKS:
        word = (midpoints >> np.uint64(shift)).astype(np.int64) & ((1 << width) - 1)
        codeword = word ^ errors[high[word >> 11] ^ low[word & 0x7FF]]
        anchor = anchor << 12 | codeword >> 11
        shift += width
    anchor.sort(axis=1)
    anchor[:, 1:][anchor[:, 1:] == anchor[:, :-1]] = -1
    return anchor


def near_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fp`` at most ``max_bits`` (even) apart.

    Every link joins two such fingerprints. At crowded anchors not every pair gets a
    link of its own, but each pair stays connected: the members are grouped by the
    midpoints themselves, and all that share a midpoint link to the smallest of them.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    checkpoint_root(fingerprints.sparkSession)

    def compute(values: pa.Array):
        found = anchors(values.to_numpy(zero_copy_only=False).view(np.uint64), max_bits)
        used = found >= 0
        return [pa.ListArray.from_arrays(np.r_[0, np.cumsum(used.sum(axis=1))].astype(np.int32), pa.array(found[used]))]

    placed = with_computed(fingerprints.select("fp").distinct(), ["fp"], "anchors array<bigint>", compute)
    placed = placed.select("fp", F.explode("anchors").alias("anchor")).checkpoint()
    shared = placed.groupBy("anchor").agg(F.count("*").alias("members")).where("members > 1")
    met = placed.join(shared, "anchor")

    few = met.where(F.col("members") <= CROWDED)
    pairs = (
        few.select("anchor", F.col("fp").alias("a"))
        .join(few.select("anchor", F.col("fp").alias("b")), "anchor")
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
    )
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    signed = F.array(*(F.lit(flip - (1 << 64) if flip >> 63 else flip).cast("long") for flip in flips))
    # A midpoint has at most len(flips) fingerprints around it, so these sets are bounded.
    around = (
        met.where(F.col("members") > CROWDED)
        .select("fp")
        .distinct()
        .select("fp", F.explode(signed).alias("flip"))
        .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("midpoint"))
        .agg(F.collect_set("fp").alias("around"))
        .where(F.size("around") > 1)
    )
    stars = around.select(F.array_min("around").alias("a"), F.explode("around").alias("b")).where("a < b")
    return pairs.unionByName(stars)


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``df``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the row's own included.
    A null text counts as empty; all texts without words have fingerprint 0 and are
    linked like any other. Rows with a null id are linked too but lend no id, so a
    component of such rows alone has a null one. Repeated rows stay.
    """
    spark = df.sparkSession
    checkpoint_root(spark)

    def compute(texts: pa.Array):
        values = [fingerprint(value or b"", words_per_shingle) for value in texts.cast(pa.binary()).to_pylist()]
        return [pa.array(np.array(values, np.uint64).view(np.int64))]

    marked = with_computed(df.select(column(doc_id).alias("doc_id"), column(text).alias("text")), ["text"], "fp bigint", compute, keep=["doc_id"]).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    grouped = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    components = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_fingerprint = grouped.join(components, "root").select("fp", "component_id")
    return marked.join(by_fingerprint, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(df: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``df`` for each group of near duplicates: that of smallest id.

    Rows with a null id come last, and one of several rows that share the smallest id stays.
    """
    checkpoint_root(df.sparkSession)
    keyed = df.withColumn("__key", row_key(doc_id, text))
    groups = near_duplicates(keyed, "__key", text, words_per_shingle, max_bits)
    # Most rows are alone or stand for their group under a key of their own; only the others need a closer look.
    keys = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("component_id").alias("first"))
    others = keys.select(F.col("doc_id").alias("__other"), (F.col("doc_id") == F.col("first")).alias("stays"), "rows").where("not stays or rows > 1").checkpoint()
    is_other = F.col("__key") == F.col("__other")
    copies = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    repeated = keyed.join(others.where("stays"), is_other, "left_semi").withColumn("__copy", copies).where("__copy = 1")
    kept = keyed.join(others.select("__other"), is_other, "left_anti").unionByName(repeated.drop("__copy"))
    return kept.select(*map(column, without(df, [])))
