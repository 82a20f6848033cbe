"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before it kept, reads them from Parquet and returns a DataFrame; all but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.llm.lines import remove_repeated_lines
from arenalytics.llm.mixing import mix_sources
from arenalytics.llm.near_duplicates import drop_near_duplicates
from arenalytics.llm.packing import pack_documents
from arenalytics.llm.quality import keep_good_documents
from arenalytics.llm.queries import tokenizer_file
from arenalytics.session import materialize
from arenalytics.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    """Documents whose text a stage has changed, with ``n_chars`` to match."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or mostly repetition."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out line runs that an earlier place has; a document left without text goes."""
    left = remove_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return _with_length(left.select(*docs.columns))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights, repeating and cutting documents."""
    return _with_length(mix_sources(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("source mixing", source_mixing),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a lake folder, writing each result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
