"""One job for each operator, over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.alignment import align_tokens
from ticketlens.llm.importance import draw_like
from ticketlens.llm.line_dedup import drop_repeated_lines
from ticketlens.llm.mixing import mix
from ticketlens.llm.ngram_join import near_copies
from ticketlens.llm.nn_descent import nearest
from ticketlens.llm.numbering import numbered
from ticketlens.llm.passages import drop_repeated_passages
from ticketlens.llm.placement import even_tree, place, with_region
from ticketlens.llm.quality import judge
from ticketlens.llm.secrets import KINDS, find_secrets
from ticketlens.llm.unigram import count_tokens, decode, encode
from ticketlens.llm.wrappers import extract_main_text
from ticketlens.sources.tables import read_table


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines each document keeps once lines that an earlier document holds are gone."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document when sources weigh 5, 2, 1, 5, 2, 1 and so on."""
    docs = read_table(spark, tables_dir, "documents")
    plan = mix(docs, F.array("source"), cycling_weights)
    return plan.select(F.col("id").alias("doc_id"), "size", F.col("source_sizes")[0].alias("source_size"), F.col("targets")[0].alias("target"), (F.col("size") * F.col("copies")).alias("taken"), "copies")


def cycling_weights(sources: list) -> dict:
    return {source: (5, 2, 1)[k % 3] for k, source in enumerate(sources)}


def ngram_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word runs."""
    return near_copies(read_table(spark, tables_dir, "documents"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: how many of each usual form, and where all of them lie."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    numbers = [count_kind("forms", kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select(F.col("id").alias("doc_id"), *numbers, F.sha2(span_list("forms"), 256).alias("base_sha256"), span_list("spans").alias("spans"))


def count_kind(spans: str, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda x: x.kind == KINDS.index(kind))).cast("long")


def span_list(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x.kind), x.start, x.end)), ",")


def vocabulary_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_model() -> str:
    return vocabulary_file("piece_bpe_32k.model")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens in each document."""
    return count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), piece_model()).select("doc_id", "n_tokens")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's piece ids, and whether they spell its text again."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = decode(encode(docs, piece_model()), piece_model())
    return both.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", (F.col("text") == F.col("decoded")).alias("same_text"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document's text, and whether it is worth keeping."""
    found = judge(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "surprise", "lowest", "highest")


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each web page."""
    found = extract_main_text(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors for every hundredth id."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0")).withColumnRenamed("id", "vec_id")


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document keeps once passages that start earlier elsewhere are gone."""
    kept = drop_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document among 40, its slot there, and where it lies once a region with a 41st shard is added."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    tree = even_tree(regions=5, racks=2, shards=4)
    grown = place(docs, with_region(tree, "region 5", {"rack 0": {40: 1.0}})).withColumnRenamed("shard", "grown_shard")
    slots = numbered(place(grown, tree), ["doc_id", "text_crc32"], within=["shard"], into="slot")
    return slots.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "region", "rack", "shard", "slot", "grown_shard")


def target_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that its words are spread like the benchmark's."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return draw_like(docs, target, percent=10, longest=1).select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary lie over each document."""
    found = align_tokens(read_table(spark, tables_dir, "documents"), vocabulary_file("byte_bpe_50k.json"), piece_model())
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
