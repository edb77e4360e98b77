"""From raw documents to token ids: reject junk, drop repeated lines and near copies, mix, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.line_dedup import drop_repeated_lines
from ticketlens.llm.mixing import mix, mixed_copies
from ticketlens.llm.ngram_join import one_of_each_group
from ticketlens.llm.quality import keep_good
from ticketlens.llm.queries import cycling_weights, piece_model
from ticketlens.llm.text import saved
from ticketlens.llm.unigram import encode
from ticketlens.sources.tables import read_table


def reject_junk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the plain rules and read like their language."""
    return keep_good(docs)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixed_copies(docs, mix(docs, F.array("source"), cycling_weights))


def to_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document in the mix."""
    return encode(docs.select("doc_id", "source", "text"), piece_model()).select("doc_id", "source", F.size("pieces").alias("n_pieces"), "pieces")


STAGES = [
    ("quality rules", reject_junk),
    ("line dedup", drop_lines),
    ("n-gram join", drop_near_copies),
    ("source mix", mix_sources),
    ("piece encoding", to_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents, each one's result written before the next begins."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
