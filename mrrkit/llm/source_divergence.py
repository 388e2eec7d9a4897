"""How the sources of a language differ in their words.

Every source of a language gives each of the language's common terms a smoothed
probability, in billionths. Two sources are as far apart as the sum, over these
terms, of the squared difference of their probabilities over their sum; and the
terms that a source uses more than its language does describe it.

Copied texts are common, so equal texts of a language are first collapsed into one
with the number of its documents in each source. It is cut into terms once, and
its counts are weighted by these numbers. Most terms are missing from most sources.
For them a source's probability is the same, so pairs of sources are compared over
the terms that both use, and the rest follows from each source's own counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mrrkit.llm.common import LETTERS, read_parquet_table, slices, stored, terms_of

# Documents of a language in which a term must stand to be compared.
MIN_DOCUMENTS = 10

# Terms that are listed for each source.
TOP_TERMS = 10


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``(text, lang, places)`` for each different text of a language in
    ``docs(lang, source, text)``. ``places`` holds ``(source, n)``, the number of
    documents with the text in each source."""
    hashed = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    by_source = hashed.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("n"))
    places = by_source.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("places"))
    texts = hashed.select("lang", "digest", "text").dropDuplicates(["lang", "digest"])
    return texts.join(places, ["lang", "digest"]).select("text", "lang", "places")


def _count_terms(texts: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences of a term and documents with
    it, in parts that still have to be added up."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            terms, starts = terms_of(piece["text"], LETTERS)
            coded = terms.dictionary_encode()
            size = max(1, len(coded.dictionary))
            owner = np.repeat(np.arange(piece.num_rows), np.diff(starts))
            held, times = np.unique(owner * size + coded.indices.to_numpy(), return_counts=True)
            owner, term = held // size, held % size
            langs = piece["lang"].dictionary_encode()
            places = piece["places"]
            first, n_places = places.offsets.to_numpy()[:-1], places.value_lengths().to_numpy()
            sources = places.values.field("source").dictionary_encode()
            weights = places.values.field("n").to_numpy()
            lang, source = langs.indices.to_numpy().astype(np.int64), sources.indices.to_numpy().astype(np.int64)
            # The first place of every text, then the second of those that have one.
            for turn in range(int(n_places.max(initial=0))):
                more = n_places[owner] > turn
                owner, term, times = owner[more], term[more], times[more]
                place = first[owner] + turn
                key = (lang[owner] * len(sources.dictionary) + source[place]) * size + term
                keys, group = np.unique(key, return_inverse=True)
                n = np.zeros(len(keys), np.int64)
                docs = np.zeros(len(keys), np.int64)
                np.add.at(n, group, times * weights[place])
                np.add.at(docs, group, weights[place])
                home = keys // size
                columns = [langs.dictionary.take(home // len(sources.dictionary)), sources.dictionary.take(home % len(sources.dictionary))]
                columns += [coded.dictionary.take(keys % size).cast(pa.string()), n, docs]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "source", "term", "n", "docs"])

    return texts.mapInArrow(work, "lang string, source string, term string, n long, docs long")


def common_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(lang, source, term, n)``: occurrences of each term in each source that has
    it, for terms in at least ``min_documents`` documents of the language."""
    parts = _count_terms(distinct_texts(docs)).groupBy("lang", "term", "source")
    counts = parts.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    spread = F.sum("docs").over(Window.partitionBy("lang", "term"))
    return counts.withColumn("spread", spread).filter(F.col("spread") >= min_documents).select("lang", "source", "term", "n")


def _probability(n: str, total: str, kept: str) -> Column:
    """Smoothed, in billionths and rounded down. Products can exceed 64 bits, which
    decimals don't."""
    return F.expr(f"1 + cast(1000000000 as decimal(10,0)) * cast({n} + 2 as decimal(19,0)) div cast({total} + 2 * {kept} as decimal(20,0))")


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def _pair_values(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``(a, b, value)``: the distance of any two different sources of a language,
    given ``terms(lang, term, id, p, none)`` and ``groups(lang, id, none, kept)``, where
    ``none`` is a source's probability of a term that it lacks."""
    # Over terms that both have, with what the other two sums count for them taken off.
    own = F.collect_list(F.struct("id", "p", "none"))
    per_term = terms.groupBy("lang", "term").agg(own.alias("own")).select("own", F.posexplode("own").alias("at", "x"))
    both = per_term.select("x", F.explode(F.expr("slice(own, at + 2, size(own))")).alias("y"))
    extra = f"{_distance('x.p', 'y.p')} - {_distance('x.p', 'y.none')} - {_distance('x.none', 'y.p')} + {_distance('x.none', 'y.none')}"
    both = both.selectExpr("least(x.id, y.id) as a", "greatest(x.id, y.id) as b", f"{extra} as value").groupBy("a", "b").agg(F.sum("value").alias("value"))

    # Over the terms of one source, as if the other lacked them all. Terms with
    # equal probabilities are taken together.
    levels = terms.groupBy("lang", "id", "none", "p").agg(F.count(F.lit(1)).alias("n"))
    others = groups.select("lang", F.col("id").alias("other"), F.col("none").alias("other_none"))
    alone = levels.join(others, "lang").filter("id <> other")
    alone = alone.selectExpr("least(id, other) as a", "greatest(id, other) as b", f"n * ({_distance('p', 'other_none')} - {_distance('none', 'other_none')}) as value")

    # As if both lacked every term.
    neither = groups.join(others, "lang").filter("id < other").selectExpr("id as a", "other as b", f"if(kept = 0, 0, kept * {_distance('none', 'other_none')}) as value")
    return neither.union(alone).union(both).groupBy("a", "b").agg(F.sum("value").alias("value"))


def source_divergence(df: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of a language.

    Part ``pair`` has the distance to each other source of the language, part ``term``
    the ``top`` terms that set the source apart from its language. Ranks begin at 1
    with the largest value; of equal values, the item that sorts first goes first.

    Nulls count as empty strings, and repeated rows as documents of their own. A
    language without common terms has distances of 0 and no terms; a source that is
    alone in its language has no pairs. An empty table gives no rows. Memory grows
    with the number of sources of a language, not with their documents.
    """
    docs = df.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = stored(common_terms(docs, min_documents), "source-terms")
    kept = counts.groupBy("lang").agg(F.count_distinct("term").alias("kept"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sized = docs.select("lang", "source").distinct().join(kept, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0, ["kept", "lang_total", "total"])
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source"))
    none = F.when(F.col("kept") > 0, _probability("0", "total", "greatest(kept, 1)")).otherwise(0)
    groups = stored(sized.withColumn("id", F.struct("lang", number.alias("number"))).withColumn("none", none), "source-groups")

    terms = counts.join(groups, ["lang", "source"]).withColumn("p", _probability("n", "total", "kept"))
    pairs = _pair_values(terms, groups)
    both_ways = pairs.union(pairs.select("b", "a", "value"))
    names = groups.select("id", "lang", "source")
    other = names.select(F.col("id").alias("b"), F.col("source").alias("item"))
    pair = both_ways.join(names.withColumnRenamed("id", "a"), "a").join(other, "b").select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    usual = counts.groupBy("lang", "term").agg(F.sum("n").alias("all_n"))
    told = terms.join(usual, ["lang", "term"]).withColumn("q", _probability("all_n", "lang_total", "kept")).filter("p > q")
    told = told.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_distance("p", "q")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = F.row_number().over(order).alias("rank")
    return pair.select("*", ranked).union(told.select("*", ranked).filter(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language in ``documents`` lie apart, and the terms
    that are typical of each."""
    return source_divergence(read_parquet_table(spark, data_dir, "documents"))
