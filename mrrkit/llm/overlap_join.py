"""Joining texts whose word shingles overlap, and grouping them.

Two texts link when their sets of shingles have a Jaccard similarity of at least
a threshold. The join finds every link in three steps:

1. Equal sets become one node. The range of hash values is cut into so many
   parts that similar sets must agree on several whole parts. Each set leaves out
   its commonest parts, one fewer than that, and is a suspect if it shares one
   of the rest. The numbers follow from the threshold, so no link is missed,
   while a passage that many texts quote makes few suspects.
2. Suspects that hang together are compared by a T-occurrence search: of the
   inverted lists of a set's shingles, the short ones are merged and counted, and
   the long ones are only probed for the candidates left (DivideSkip).
3. Texts that can be reached over links form a component.

A link inside an existing component adds nothing to it, so for components it is not
looked for again: a group of n copies costs about n links, not n squared.
``overlap_links`` returns all links between different sets, which can be that many.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from mrrkit.llm.common import connected_components, read_parquet_table, slices, split_by_members, stored
from mrrkit.llm.repetition import split_words

# Shingles that a task compares with as many others at once; each set counts for
# some more, so that a block of short texts is bounded as well.
BLOCK_SHINGLES = 2 << 20
SET_WEIGHT = 500

# Sizes within one class differ by at most this factor.
CLASS_RATIO = 1.5

# One in so many parts, and two more, can be left out by a set.
SPARE_SHARE = 6

# Sets that a task remembers, so as not to repeat their keys.
REMEMBERED_SETS = 1_000_000

# Weight of merging against probing when lists are divided into short and long.
PROBE_WEIGHT = 0.05

ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its distinct runs of
    ``length`` words, ASCII letters in lower case. A shorter text has one run of
    all its words; one without words has none."""
    words, starts = split_words(pc.ascii_lower(texts.fill_null("")))
    coded = words.dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)[coded.indices.to_numpy()]
    with np.errstate(over="ignore"):
        for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            own = hashes[begin:end]
            run = min(length, len(own))
            if not run:
                yield np.empty(0, np.uint64)
                continue
            out = np.zeros(len(own) - run + 1, np.uint64)
            for i in range(run):
                out = _mix(out * np.uint64(3) + own[i : i + len(out)] + ODD)
            yield np.unique(out)


def part_keys(shingles: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a set's parts, the size class that each is for, and how many of
    that class's keys the set may leave out, the commonest first. Two sets that
    are similar enough then still share a key.

    Two sets that link differ in at most ``far`` shingles, the most for the
    smaller one's class. Of ``far + 1 + spare`` parts they agree on more than
    ``spare``, so each can do without its ``spare`` commonest ones. Empty parts
    are the commonest of all; a set with too many has one key for them.
    """
    size = len(shingles)
    keys, classes, spares = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    own = int(math.log(size, CLASS_RATIO) + 1e-9) if size else -1
    for group in range(own, -1, -1):
        top = math.ceil(CLASS_RATIO ** (group + 1))
        # The smaller set of a pair has fewer than ``top`` shingles.
        if group < own and size * similarity > top:
            break
        far = int((1 - similarity) / similarity * top + 1e-9)
        spare = far // SPARE_SHARE + 2
        parts = far + 1 + spare
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        empty = parts - len(first)
        with np.errstate(over="ignore"):
            found = _mix(np.add.reduceat(_mix(shingles), first) + part[first] * ODD + np.uint64(group + 1))
            if empty > spare:
                found = np.append(found, _mix(np.array([group + 1], np.uint64) * ODD))
        keys.append(found)
        classes.append(np.full(len(found), group))
        spares.append(np.full(len(found), max(0, spare - empty)))
    return np.concatenate(keys).view(np.int64), np.concatenate(classes), np.concatenate(spares)


def find_links(sets: list[np.ndarray], similarity: float, split: int | None = None, every: bool = False) -> list[tuple[int, int]]:
    """Links that join each component of ``sets``, by index, or ``every`` link; with
    ``split``, only sets from there on are looked up, among those before it."""
    queries = range(split or 0, len(sets))
    indexed = len(sets) if split is None else split
    owner = np.repeat(np.arange(indexed), [len(s) for s in sets[:indexed]])
    flat = np.concatenate([np.empty(0, np.uint64), *sets[:indexed]])
    order = np.argsort(flat, kind="stable")
    values, owner = flat[order], owner[order]
    sizes = np.array([len(s) for s in sets])
    root = np.arange(len(sets))
    links = []
    for q in queries:
        own = sets[q]
        # A partner of s shingles shares at least this many, whatever its size.
        need = math.ceil(similarity * len(own) - 1e-9)
        begin, end = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        by_length = np.argsort(end - begin)
        longest = int(end[by_length[-1]] - begin[by_length[-1]]) if len(own) else 0
        n_long = min(need - 1, int(need / (PROBE_WEIGHT * math.log2(longest + 1) + 1))) if longest > 1 else 0
        short, long_ = by_length[: len(own) - n_long], by_length[len(own) - n_long :]
        merged = np.concatenate([np.empty(0, np.int64), *(owner[i:j] for i, j in zip(begin[short], end[short]) if j > i)])
        count = np.bincount(merged, minlength=indexed)
        near = np.flatnonzero(count >= max(1, need - n_long))
        near = near[(near < q) & (every | (root[near] != root[q]))]
        total = count[near]
        for turn, i in enumerate(long_):
            if not len(near):
                break
            own_list = owner[begin[i] : end[i]]
            at = np.minimum(np.searchsorted(own_list, near), len(own_list) - 1)
            total = total + (own_list[at] == near)
            alive = total + n_long - turn - 1 >= need
            near, total = near[alive], total[alive]
        # In hundredths, so that a similarity just at the threshold counts.
        alike = 100 * total >= round(100 * similarity) * (len(own) + sizes[near] - total)
        for other in near[alike].tolist():
            if every:
                links.append((other, q))
            elif root[other] != root[q]:
                links.append((other, q))
                root[root == root[other]] = root[q]
    return links


def _sets(df: DataFrame, length: int, similarity: float) -> DataFrame:
    """``doc``, ``text_hash``, ``n_shingles``, ``node`` (hash of the set) and what
    ``part_keys`` tells of the set. A task gives the keys of equal sets once, so a
    large group of copies has as many rows with keys as tasks."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for piece in slices(batches, "text", 4 << 20):
            if len(seen) > REMEMBERED_SETS:
                seen.clear()
            found = list(shingle_sets(piece["text"], length))
            with np.errstate(over="ignore"):
                nodes = [int(_mix(np.add.reduce(_mix(s + ODD), keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) if len(s) else None for s in found]
            keys = []
            for node, own in zip(nodes, found):
                keys.append(part_keys(none if node in seen else own, similarity))
                seen.add(node)
            columns = [pa.array([len(s) for s in found], pa.int64()), pa.array(nodes, pa.int64())]
            columns += [pa.array([k[i] for k in keys], pa.list_(pa.int64())) for i in range(3)]
            yield pa.RecordBatch.from_arrays([piece["doc"], piece["text_hash"], *columns], schema.names)

    none = np.empty(0, np.uint64)
    rows = df.select("doc", F.xxhash64("text").alias("text_hash"), "text")
    schema = rows.select("doc", "text_hash").schema.add("n_shingles", "long").add("node", "long")
    for name in ("part", "size_class", "spare"):
        schema = schema.add(name, ArrayType(LongType()))
    return rows.mapInArrow(work, schema)


def _suspect_pairs(sets: DataFrame) -> DataFrame:
    """``(a, b)``: pairs that join all sets that share a part which neither leaves out."""
    # Copies from several tasks count as holders of their own, which changes nothing
    # but the order in which sets leave parts out, for all of them alike.
    keys = sets.select("node", F.explode(F.arrays_zip("part", "size_class", "spare")).alias("key")).select("node", "key.*")
    shared = keys.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("part"))).filter("holders > 1")
    commonest = Window.partitionBy("node", "size_class").orderBy(F.desc("holders"), "part")
    used = stored(shared.withColumn("turn", F.dense_rank().over(commonest)).filter("turn > spare").select("part", "node"), "shared-parts")
    first = used.groupBy("part").agg(F.min("node").alias("a"))
    return used.join(first, "part").filter("a <> node").select("a", F.col("node").alias("b")).distinct()


def _block_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """``members(node, component, n_shingles, at)`` with the pairs of blocks ``(one,
    two)`` that each is compared in. A large component is cut by size and then by
    hash; blocks of very different sizes are not compared."""
    weight = F.sum(F.col("n_shingles") + SET_WEIGHT)
    sized = members.join(members.groupBy("component").agg(weight.alias("weight")), "component").withColumn(
        "size_class", F.when(F.col("weight") <= BLOCK_SHINGLES, 0).otherwise(F.floor(F.log(CLASS_RATIO, "n_shingles")) + 1)
    )
    cuts = sized.groupBy("component", "size_class").agg(F.ceil(weight / BLOCK_SHINGLES).alias("cuts"))
    block = F.shiftleft(F.col("size_class").cast("long"), 32) + F.pmod(F.xxhash64("node"), "cuts")
    blocks = stored(sized.join(cuts, ["component", "size_class"]).select(*members.columns, block.alias("block")), "suspect-blocks")

    spans = blocks.groupBy("component", "block").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    a, b = spans.alias("a"), spans.alias("b")
    meet = F.expr(f"a.component = b.component and a.block <= b.block and b.low * {similarity} <= a.high")
    pairs = a.join(b, meet).selectExpr("a.component", "a.block as one", "b.block as two")
    sides = pairs.selectExpr("component", "one", "two", "one as block").union(pairs.filter("one <> two").selectExpr("component", "one", "two", "two as block"))
    return blocks.join(sides, ["component", "block"])


def _block_links(suspects: DataFrame, length: int, similarity: float, every: bool) -> DataFrame:
    """``(a, b)``: links between the texts of each pair of blocks."""

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending")])
        blocks, nodes = table["block"].to_numpy(), table["node"].to_numpy()
        split = int(np.searchsorted(blocks, blocks[-1])) if blocks[0] != blocks[-1] else None
        sets = [s for piece in slices(table.to_batches(), "text", 4 << 20) for s in shingle_sets(piece["text"], length)]
        one, two = np.array(find_links(sets, similarity, split, every), np.int64).reshape(-1, 2).T
        return pa.table({"a": nodes[one], "b": nodes[two]})

    return suspects.groupBy("component", "one", "two").applyInArrow(search, "a long, b long")


def _linked_sets(docs: DataFrame, length: int, similarity: float, every: bool = False) -> tuple[DataFrame, DataFrame]:
    """The shingle sets of ``docs(doc, text)``, and links ``(a, b)`` between their nodes."""
    sets = stored(_sets(docs, length, similarity), "shingle-keys")
    groups = stored(connected_components(stored(_suspect_pairs(sets), "suspect-pairs")), "suspect-groups")

    # Who is compared with whom is settled on numbers alone. Then the texts of
    # suspects are read again, one for each distinct set.
    row_key = F.xxhash64("doc", "text_hash").alias("at")
    members = sets.select("node", "n_shingles", row_key).join(groups, "node").groupBy("node", "component", "n_shingles").agg(F.min("at").alias("at"))
    compared = stored(_block_pairs(members, similarity), "block-pairs")
    texts, _ = split_by_members(docs.withColumn("text_hash", F.xxhash64("text")).select("doc", "text", row_key), F.col("at"), compared.select("at"))
    texts = texts.join(compared.select("at").distinct(), "at", "left_semi").dropDuplicates(["at"])
    suspects = texts.select("at", "text").join(compared, "at").select("component", "one", "two", "block", "node", "text")
    links = stored(_block_links(suspects, length, similarity, every), "links")
    return sets, links


def overlap_components(df: DataFrame, length: int, similarity: float, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc, text_hash, n_shingles, component, group)`` for every row of ``df``.

    ``component`` is the smallest ``key`` that links lead to, its own included.
    Texts without words link with nothing and have no ``group``; all others have
    one number for each component. Rows with equal texts link whatever their
    keys; a null key names a component only if there is no other."""
    docs = df.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    sets, links = _linked_sets(docs, length, similarity)
    parts = stored(connected_components(links), "linked-sets")
    member = sets.select("doc", "text_hash", "n_shingles", "node").join(parts, "node", "left").withColumn("set", F.coalesce("component", "node"))
    lowest = member.filter("set is not null").groupBy("set").agg(F.min("doc").alias("lowest")).withColumnRenamed("set", "of")
    return member.join(lowest, F.expr("set = of"), "left").select(
        "doc", "text_hash", "n_shingles", F.coalesce("lowest", "doc").alias("component"), F.col("set").alias("group")
    )


def overlap_links(df: DataFrame, length: int, similarity: float, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Every link between different sets of shingles, as ``(a, b)``, and for every row
    of ``df`` ``(doc, text_hash, node, n_links)``: the set that it has, which is null
    for a text without words, and with how many other sets that links."""
    sets, links = _linked_sets(df.select(F.col(key).alias("doc"), F.col(text).alias("text")), length, similarity, every=True)
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n_links"))
    return links, sets.select("doc", "text_hash", "node").join(ends, "node", "left").select("doc", "text_hash", "node", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_each(df: DataFrame, length: int, similarity: float, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``df`` for each component: that with the smallest key, and of
    several texts under it the one with the smallest hash. Texts without words
    all stay. Columns are as they were."""
    found = stored(overlap_components(df, length, similarity, key, text), "overlap-groups").filter("group is not null")
    shared = found.groupBy("group").agg(F.min(F.struct("doc", "text_hash")).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    rivals = stored(found.join(shared, "group").select("doc", "text_hash", F.expr("struct(doc, text_hash) <=> first").alias("stays")), "copies")
    row_id = F.xxhash64("doc", "text_hash")
    hashed = df.select(F.struct(*df.columns).alias("row"), df[key].alias("doc"), F.xxhash64(df[text]).alias("text_hash"))
    # Rows without copies are passed on where they lie.
    concerned, alone = split_by_members(hashed, row_id, rivals.select(row_id))
    others = rivals.filter("not stays").select(F.col("doc").alias("of"), F.col("text_hash").alias("hash")).distinct()
    rest = concerned.join(others, F.expr("doc <=> of and text_hash = hash"), "left_anti")
    # The same text can stand under one key several times.
    wordless = F.when(F.coalesce(F.col("row")[text], F.lit("")).rlike(r"[^ \t-\r]"), F.lit(0)).otherwise(F.monotonically_increasing_id())
    single = rest.withColumn("turn", wordless).dropDuplicates(["doc", "text_hash", "turn"])
    return single.select("row").union(alone.select("row")).select(*(F.col("row").getField(c).alias(c) for c in df.columns))


def document_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of texts that share nine in ten of their
    three-word shingles."""
    found = overlap_components(read_parquet_table(spark, data_dir, "documents"), length=3, similarity=0.9)
    return found.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
