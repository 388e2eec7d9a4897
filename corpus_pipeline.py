"""From raw documents to token ids, in five stages.

Each stage works on the rows that the one before it kept. Stages before the last
return the columns of ``documents``; between stages the rows are stored, so an
executor that is lost costs a re-read and not the stages before. Every stage takes an
empty table and passes it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.byte_pairs import encode_texts, tokenizer_source
from mrrkit.llm.common import read_parquet_table, stored
from mrrkit.llm.decontamination import remove_contaminated
from mrrkit.llm.language import UNDETERMINED, label_languages, training_rows
from mrrkit.llm.overlap_join import keep_one_each
from mrrkit.llm.site_boilerplate import remove_shared_lines

# A text whose likeliest language is less likely than this has none.
MIN_LANGUAGE_SCORE = 0.4

# Near copies share this part of their runs of so many words.
SHINGLE_WORDS = 5
COPY_SIMILARITY = 0.8


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts in no recognisable language and fills in missing labels.

    Null and empty texts, and those without letters, go. Equal texts get equal
    labels, so repeated rows stay or go together. An existing label is kept."""
    row = docs.select(F.struct(*docs.columns).alias("row"), "text")
    labelled = label_languages(row, training_rows(docs))
    kept = labelled.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    lang = F.coalesce(F.col("row.lang"), F.col("lang_pred")).alias("lang")
    return kept.select(*(lang if c == "lang" else F.col("row").getField(c).alias(c) for c in docs.columns))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes out lines that many sites share. All rows stay, repeated ones too, even
    if nothing is left of a text; rows without a source count for no site."""
    cleaned = remove_shared_lines(docs)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", n_chars).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, that with the smallest key, and
    one of repeated rows. Null texts and texts without words are copies of nothing."""
    return keep_one_each(docs, SHINGLE_WORDS, COPY_SIMILARITY)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark. Texts and items that are
    null or empty match nothing; repeated rows stay or go together."""
    return remove_contaminated(docs, read_parquet_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left, repeated rows included. A null or empty
    text has no ids."""
    ids = encode_texts(docs.select("doc_id", "lang", "source", "text"), tokenizer_source())
    return ids.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", keep_languages),
    ("boilerplate", drop_boilerplate),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_texts),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the cleaned documents of ``data_dir``."""
    docs = read_parquet_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
