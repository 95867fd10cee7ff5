"""Groups of documents that share most of their word shingles, found exactly.

Two sets of n and m shingles whose similarity reaches the threshold differ in so few
shingles that, whatever the order of all shingles, the first few of each set (its prefix)
have one in common. So two documents are compared only if they share a prefix shingle
under several orders: the first order finds the candidates by a join, the others filter
them. All orders put shingles of rarely used hash buckets first, so that license lines and
other passages that many documents share hardly ever bring documents together.

Equal sets are one candidate. Where very many sets meet at one shingle, most are near copies
of one text: all of them are compared with the least edited one, and then only those pairs
that this has not yet joined. No link is lost, as groups need connections and not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.llm.columns import SLICE_ROWS, column
from cohortlens.llm.graph import connected_components
from cohortlens.session import checkpoint_root, new_output_dir, ship_package

#: Odd multipliers: the first combines word hashes, the others shuffle shingles, one for each order.
COMBINE = np.uint64(0x9E3779B97F4A7C15)
ORDERS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB))

#: Hash buckets in which the use of shingles is counted.
COUNTERS = 1 << 18

#: Shingles with more sets than this compare them through the least edited one first.
CROWDED = 8

#: Size of the filter that picks the texts of candidates.
FILTER_BITS = 1 << 24


@dataclass(frozen=True)
class Likeness:
    """When two sets link: ``percent`` of their union is common to both."""

    percent: int = 85
    words: int = 4

    def prefix(self, size: int) -> int:
        """How many shingles of a set of ``size`` can be missing from a linked set, and one more."""
        return size - -(-self.percent * size // 100) + 1

    def reached(self, common: Column, a: Column, b: Column) -> Column:
        """Whether sets of ``a`` and ``b`` shingles with ``common`` ones link."""
        return common * 100 >= (a + b - common) * self.percent


def shingles(text: bytes, words: int) -> np.ndarray:
    """Distinct hashes of all runs of ``words`` words, sorted; fewer words make one run.

    A-Z are lower-cased; words end at ASCII white space.
    """
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    words = min(words, len(found))
    count = len(found) - words + 1
    runs = hashes[:count].copy()
    for i in range(1, words):
        runs = runs * COMBINE + hashes[i : i + count]
    return np.unique(runs)


def set_id(found: np.ndarray) -> int:
    """A number that equal sets share; 0 for the empty set."""
    return xxhash.xxh64_intdigest(found.tobytes()) >> 1 | 1 if len(found) else 0


def ordered(found: np.ndarray, usage: np.ndarray, multiplier: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` shingles: those of rarely used buckets first, shuffled among equals."""
    keys = usage[found % np.uint64(len(usage))] << np.uint64(54) | found * multiplier >> np.uint64(10)
    if count < len(found):
        first = np.argpartition(keys, count - 1)[:count]
        found, keys = found[first], keys[first]
    return found[np.argsort(keys)]


def _lists(arrays: list[np.ndarray], kind: type) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, kind), *(found.astype(kind) for found in arrays)])))


def _texts(values: pa.Array) -> list[bytes]:
    return [value or b"" for value in values.cast(pa.binary()).to_pylist()]


def mark_sets(docs: DataFrame, words: int, counters: int = COUNTERS) -> tuple[DataFrame, np.ndarray]:
    """(doc_id, text_hash, n, set_id) of every row of ``docs(doc_id, text)``, and how much each bucket is used.

    Both come from one pass over the texts; every task adds its counts up before it reports them.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("text_hash bigint, n bigint, set_id bigint, used array<bigint>")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, kinds = np.zeros(counters, np.int64), None
        for batch in batches:
            kinds = [batch.schema.field(i).type for i in range(2)]
            for start in range(0, batch.num_rows, SLICE_ROWS):
                ids, hashes, texts = batch.slice(start, SLICE_ROWS).columns
                sets = [shingles(text, words) for text in _texts(texts)]
                used += np.bincount((np.concatenate(sets) % np.uint64(counters)).astype(np.int64), minlength=counters)
                sizes, marks = pa.array(list(map(len, sets)), pa.int64()), pa.array(list(map(set_id, sets)), pa.int64())
                yield pa.RecordBatch.from_arrays([ids, hashes, sizes, marks, pa.nulls(len(sets), pa.list_(pa.int64()))], names=schema.names)
        if kinds:
            none = [pa.nulls(1, kind) for kind in (*kinds, pa.int64(), pa.int64())]
            places = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays([*none, _lists([places + (used[places] << 32)], np.int64)], names=schema.names)

    both = rows.mapInArrow(run, schema).checkpoint()
    counts = both.where("used is not null").select(F.explode("used").alias("used"))
    sums = counts.groupBy((F.col("used") % (1 << 32)).alias("bucket")).agg(F.sum(F.shiftright("used", 32)).alias("n")).toArrow()
    totals = np.zeros(counters)
    totals[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    usage = np.minimum(16 * np.log2(totals + 1), 1023).astype(np.uint64)
    return both.where("used is null").drop("used"), usage


def prefixes(docs: DataFrame, usage: np.ndarray, like: Likeness) -> DataFrame:
    """(set_id, n, first): each set's prefix under the first order. A task reports a set once; other tasks may report it again."""
    ship_package(docs.sparkSession)
    schema = StructType.fromDDL("set_id bigint, n bigint, first array<bigint>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                marks, sizes, first = [], [], []
                for text in _texts(batch.slice(start, SLICE_ROWS).column(0)):
                    found = shingles(text, like.words)
                    mark = set_id(found)
                    if mark and mark not in seen:
                        seen.add(mark)
                        marks.append(mark)
                        sizes.append(len(found))
                        first.append(ordered(found, usage, ORDERS[0], like.prefix(len(found))))
                yield pa.RecordBatch.from_arrays([pa.array(marks, pa.int64()), pa.array(sizes, pa.int64()), _lists(first, np.int64)], names=schema.names)

    return docs.select("text").mapInArrow(run, schema)


def shared_postings(found: DataFrame) -> DataFrame:
    """(token, set_id, n, at, sets, center): prefix shingles that several sets share.

    ``at`` is the shingle's place in the set's order, ``sets`` about how many sets share it, and
    ``center`` the one of them that has the fewest rare shingles before it.
    """
    same = Window.partitionBy("token")
    rows = found.select("set_id", "n", F.posexplode("first").alias("at", "token")).repartition("token")
    rows = rows.withColumns({"least": F.min("set_id").over(same), "most": F.max("set_id").over(same)}).where("least < most")
    return rows.drop("least", "most").withColumns({"sets": F.count("*").over(same), "center": F.min(F.struct("at", "n", "set_id")).over(same)})


def _side(postings: DataFrame, side: str) -> DataFrame:
    return postings.select("token", *(F.col(name).alias(f"{name}_{side}") for name in postings.columns if name != "token"))


def _possible(like: Likeness) -> Column:
    """Whether sets can link whose first common shingle stands at these places: none before it is common."""
    most = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    return like.reached(most, F.col("n_a"), F.col("n_b"))


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b")).distinct()


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to shared storage, so that later reads take only the columns that they need."""
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _filter_bits(hashes: DataFrame) -> np.ndarray:
    """FILTER_BITS bits, those set that the numbers in ``hashes(text_hash)`` fall on."""
    bit = F.pmod("text_hash", F.lit(FILTER_BITS))
    words = hashes.groupBy((bit / 64).cast("long").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(text_hash, {FILTER_BITS}) % 64 as int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits


def whole_sets(docs: DataFrame, wanted: DataFrame, usage: np.ndarray, like: Likeness) -> DataFrame:
    """(row, set_id, second, third, tokens) of the texts whose hashes are in ``wanted``, and of some others.

    A filter of fixed size picks the texts where they are read, so that none is shuffled.
    Prefixes and whole sets hold 32 bits of each shingle. Two of them agree by chance about once
    in four billion pairs, which could only matter to sets right at the threshold.
    """
    bits = docs.sparkSession.sparkContext.broadcast(_filter_bits(wanted))
    schema = StructType.fromDDL("row bigint, set_id bigint, second array<int>, third array<int>, tokens array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, seen = TaskContext.get().partitionId() << 32, set()
        for batch in batches:
            place = batch.column(0).to_numpy() % FILTER_BITS
            batch = batch.filter(pa.array((bits.value[place // 64] >> (place % 64) & 1).astype(bool)))
            for start in range(0, batch.num_rows, SLICE_ROWS):
                sets = {set_id(found): found for found in (shingles(text, like.words) for text in _texts(batch.slice(start, SLICE_ROWS).column(1)))}
                sets = {mark: found for mark, found in sets.items() if mark and mark not in seen}
                seen.update(sets)
                others = [[ordered(found, usage, order, like.prefix(len(found))) for found in sets.values()] for order in ORDERS[1:]]
                columns = [_lists(arrays, np.int32) for arrays in (*others, list(sets.values()))]
                yield pa.RecordBatch.from_arrays([pa.array(range(row, row + len(sets)), pa.int64()), pa.array(list(sets), pa.int64()), *columns], names=schema.names)
                row += len(sets)

    return docs.select(F.xxhash64("text"), "text").mapInArrow(run, schema)


def linked(pairs: DataFrame, docs: DataFrame, marked: DataFrame, usage: np.ndarray, like: Likeness) -> DataFrame:
    """The pairs (a, b) whose sets link: filtered by the other orders' prefixes, then compared as a whole."""
    pairs = pairs.checkpoint()
    involved = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = marked.join(involved, "set_id").groupBy("set_id").agg(F.min("text_hash").alias("text_hash"))
    sets = _stored(whole_sets(docs, wanted, usage, like), "shingle-sets")
    rows = sets.groupBy("set_id").agg(F.min("row").alias("row"))
    pairs = pairs.join(rows.select(F.col("set_id").alias("a"), F.col("row").alias("row_a")), "a").join(rows.select(F.col("set_id").alias("b"), F.col("row").alias("row_b")), "b")

    def with_sets(pairs: DataFrame, *names: str) -> DataFrame:
        for side in "ab":  # sorted at every size: these tables grow with the corpus
            pairs = pairs.join(sets.select(F.col("row").alias(f"row_{side}"), *(F.col(name).alias(f"{name}_{side}") for name in names)).hint("merge"), f"row_{side}")
        return pairs

    met = with_sets(pairs, "second", "third").where(F.arrays_overlap("second_a", "second_b") & F.arrays_overlap("third_a", "third_b"))
    whole = with_sets(met.select("a", "b", "row_a", "row_b").checkpoint(), "tokens")
    return whole.where(like.reached(F.size(F.array_intersect("tokens_a", "tokens_b")), F.size("tokens_a"), F.size("tokens_b"))).select("a", "b")


def similar_documents(df: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 85, words: int = 4) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``df``.

    Documents link if ``percent`` of the shingles that either has are common to both.
    ``component_id`` is the smallest id reachable over links, the row's own included. Texts
    that are null or without words have no shingles and link with nothing. Rows with a null id
    are linked too but lend no id. Repeated rows stay, all in one component.
    """
    checkpoint_root(df.sparkSession)
    like = Likeness(percent, words)
    docs = df.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
    marked, usage = mark_sets(docs, words)
    postings = shared_postings(prefixes(docs, usage, like)).checkpoint()
    few = postings.where(F.col("sets") <= CROWDED).select("token", "set_id", "n", "at")
    pairs = _side(few, "a").join(_side(few, "b").hint("merge"), "token").where((F.col("set_id_a") < F.col("set_id_b")) & _possible(like))
    crowds = postings.where(F.col("sets") > CROWDED)
    center = [F.col("center")[name].alias(f"{name}_b") for name in ("set_id", "n", "at")]
    stars = crowds.select(*(F.col(name).alias(f"{name}_a") for name in ("set_id", "n", "at")), *center).where((F.col("set_id_a") != F.col("set_id_b")) & _possible(like))
    links = linked(_pairs(pairs.drop("token").unionByName(stars)), docs, marked, usage, like).checkpoint()

    # What the centers have not joined: sets outside the center's component against all others, by like sizes.
    roots = connected_components(links)
    placed = crowds.select("token", "set_id", "n", "at", F.col("center.set_id").alias("center")).distinct().join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    center_roots = placed.where("set_id = center").select("token", F.col("root").alias("center_root"))
    placed = placed.join(center_roots, "token")
    band = lambda size: F.floor(F.ln(size) / F.ln(F.lit(1.03)))
    left, most = F.col("n") - F.col("at"), 100.0 / percent
    bands = F.explode(F.sequence(band(F.col("n") / most), band(F.greatest(left * (1 + most) - F.col("n"), F.col("n") / most))))
    apart = _side(placed.where("root != center_root").withColumn("band", bands).drop("center", "center_root"), "a")
    every = _side(placed.withColumn("band", band(F.col("n"))).drop("center", "center_root"), "b")
    rest = apart.join(every, (apart["token"] == every["token"]) & (F.col("band_a") == F.col("band_b")))
    rest = _pairs(rest.where((F.col("root_a") != F.col("root_b")) & _possible(like))).checkpoint()
    if not rest.isEmpty():
        roots = connected_components(links.unionByName(linked(rest, docs, marked, usage, like)))

    groups = marked.groupBy("set_id").agg(F.min("doc_id").alias("first_id")).where("set_id != 0")
    groups = groups.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    components = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_set = groups.join(components, "root").select("set_id", "component_id")
    empty = marked.where("set_id = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return marked.where("set_id != 0").join(by_set, "set_id").select("doc_id", F.col("n").alias("n_shingles"), "component_id").unionByName(empty)
