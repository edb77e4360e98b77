"""Index and search jobs: validate stored vectors, build offline indexes, search.

Offline indexes are written before they are searched, as a deployment
would: the embedding (the expensive, Python-side step) then runs once, and
the search reads the stored vectors.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.text import NON_WS
from ticketlens.operators import cleaning, knn
from ticketlens.operators.context import fetch_hits as attach_ticket_text
from ticketlens.operators.embed import HashingEmbedder, embed_text, embedding_column
from ticketlens.operators.joins import broadcast_bounded, ensure_parallel
from ticketlens.operators.nearest_join import nearest_join
from ticketlens.operators.versions import latest_versions
from ticketlens.session import new_run_dir
from ticketlens.sources import index_store, keyed_table, tables

log = logging.getLogger(__name__)

HIT_COLUMNS = ["query_id", "rank", "vec_id", "row_id", "distance"]


def hit_bound(questions: DataFrame, k: int) -> int:
    """An upper bound on the hit rows of a search: k per question (a metadata count)."""
    return questions.count() * k


def stored_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid current index of the stored ticket vectors."""
    return index_store.current_vectors(tables.ticket_vectors(spark, tables_dir))


def validate_ticket_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current valid vector per ticket row; rejected vectors go to a quarantine with a reason."""
    out_dir = out_dir or new_run_dir(spark, "index-validation")
    vectors = tables.ticket_vectors(spark, tables_dir)
    index_store.rejected_vectors(vectors).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return index_store.current_vectors(vectors)


def search_stored(spark: SparkSession, tables_dir: str, k: int, query_model: str | None = None) -> DataFrame:
    """Exact k nearest stored ticket vectors for every question with a valid vector."""
    knn.check_compatible(index_store.CURRENT_MODEL, index_store.CURRENT_DIM, query_model,
                         index_store.CURRENT_DIM)
    return knn.knn_search(
        tables.questions(spark, tables_dir), stored_index(spark, tables_dir), k,
        item_col="vec_id", payload_cols=("row_id",), dim=index_store.CURRENT_DIM,
    ).select(*HIT_COLUMNS)


def knn_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact two nearest stored ticket vectors for every question vector."""
    return search_stored(spark, tables_dir, 2)


def knn_search_k10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ten nearest stored ticket vectors for every question vector."""
    return search_stored(spark, tables_dir, 10)


def approx_knn_search(spark: SparkSession, tables_dir: str, n_lists: int | None = None) -> DataFrame:
    """Ten nearest stored vectors for every question vector, comparing only rows that meet in a coarse list."""
    index = stored_index(spark, tables_dir)
    hits = nearest_join(tables.questions(spark, tables_dir), index, 10, left_id="query_id", left_vec="query_vec", right_id="vec_id",
                        dim=index_store.CURRENT_DIM, n_lists=n_lists)
    return hits.join(index.select("vec_id", "row_id"), "vec_id").select(*HIT_COLUMNS)


def suggest_resolutions(tickets: DataFrame, k: int = 3, dim: int = index_store.CURRENT_DIM, n_lists: int | None = None) -> DataFrame:
    """What solved the ``k`` most similar tickets, for every ticket without a resolution.

    ``tickets`` has one row per ticket: ``row_id``, ``ticket_key``,
    ``resolution`` and ``embedding``.  A resolution counts if it has a character
    that isn't white space.
    """
    solved = F.coalesce(F.col("resolution").rlike(NON_WS), F.lit(False))
    open_tickets, fixed = tickets.where(~solved), tickets.where(solved)
    hits = nearest_join(open_tickets, fixed.withColumnRenamed("row_id", "solved_id"), k, left_id="row_id", right_id="solved_id", dim=dim, n_lists=n_lists)
    # A ticket that solves a large share of the others is a hot key here; adaptive execution splits it.
    named = hits.join(fixed.select(F.col("row_id").alias("solved_id"), F.col("ticket_key").alias("solved_key"), "resolution"), "solved_id")
    return named.join(open_tickets.select(F.col("row_id").alias("query_id"), "ticket_key"), "query_id").select(
        "ticket_key", "rank", "solved_key", "distance", "resolution")


def suggest_ticket_resolutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resolutions of the three most similar solved tickets, for every indexed ticket that has none."""
    newest = latest_versions(tables.tickets(spark, tables_dir).select("ticket_key", "row_id", "updated_at", "resolution"))
    indexed = newest.join(stored_index(spark, tables_dir).select("row_id", "embedding"), "row_id")
    out_dir = new_run_dir(spark, "indexed-tickets")
    indexed.write.parquet(out_dir)
    return suggest_resolutions(spark.read.parquet(out_dir))


def fetch_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned ticket text attached to each question's three nearest stored vectors."""
    hits = search_stored(spark, tables_dir, 3)
    bound = hit_bound(tables.questions(spark, tables_dir), 3)
    fetched = attach_ticket_text(hits, tables.tickets(spark, tables_dir), ("ticket_key",), bound)
    return fetched.select("query_id", "rank", "row_id", "distance", "ticket_key", "cleaned_text")


def build_ticket_index(spark: SparkSession, tables_dir: str, out_dir: str, embedder=None) -> DataFrame:
    """Clean tickets, embed the cleaned text and write the index with its payload (full rebuild)."""
    embedder = embedder or HashingEmbedder()
    cleaned = cleaning.clean_tickets(ensure_parallel(tables.tickets(spark, tables_dir)))
    indexed = embed_text(cleaned, "cleaned_text", embedder)
    index_store.write_index(indexed, out_dir, index_store.IndexMeta(embedder.name, embedder.dim))
    return spark.read.parquet(out_dir)


def embed_tickets_offline(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ticket vector index built with the offline embedder over cleaned text."""
    out_dir = out_dir or new_run_dir(spark, "ticket-index-offline")
    return build_ticket_index(spark, tables_dir, out_dir).select("row_id", "embedding")


REFRESHED_INDEX = "ticket_key string, row_id long, updated_at timestamp_ntz, cleaned_text string, embedding array<float>"


def refresh_ticket_index(spark: SparkSession, root: str, batch: DataFrame, embedder=None, buckets: int = keyed_table.BUCKETS) -> list[int]:
    """Bring the index up to date with a batch of raw ticket versions; returns the buckets rewritten.

    The newest version of a key wins, whatever the order of arrival.  Its text is
    embedded only if it differs from the text that the key has in the index.  A
    key whose newest version cleans to nothing keeps a row without a vector, so
    that an older version arriving late doesn't bring it back.
    """

    def merge(now: DataFrame | None, incoming: DataFrame) -> DataFrame:
        now = spark.createDataFrame([], REFRESHED_INDEX) if now is None else now
        old, new = F.struct("old.updated_at", "old.row_id"), F.struct("new.updated_at", "new.row_id")
        both = now.alias("old").join(latest_versions(incoming).alias("new"), "ticket_key", "full_outer")
        takes_new = F.col("old.row_id").isNull() | F.coalesce(new > old, F.lit(False))
        pick = lambda name: F.when(takes_new, F.col(f"new.{name}")).otherwise(F.col(f"old.{name}")).alias(name)
        rows = both.select("ticket_key", pick("row_id"), pick("updated_at"), pick("cleaned_text"),
                           F.when(~takes_new | F.col("new.cleaned_text").eqNullSafe(F.col("old.cleaned_text")), F.col("old.embedding")).alias("known"))
        changed = F.when((F.col("cleaned_text") != "") & F.col("known").isNull(), F.col("cleaned_text"))
        return rows.withColumn("embedding", F.coalesce("known", embedding_column(changed, embedder, skip_null=True))).drop("known")

    cleaned = ensure_parallel(batch).select("ticket_key", "row_id", "updated_at", cleaning.cleaned_text_column().alias("cleaned_text"))
    return keyed_table.update(spark, root, cleaned, merge, "ticket_key", buckets)


def indexed_tickets(spark: SparkSession, root: str) -> DataFrame:
    """The rows of a refreshed index that have a vector."""
    index = keyed_table.read(spark, root)
    return spark.createDataFrame([], REFRESHED_INDEX) if index is None else index.where(F.col("embedding").isNotNull())


def build_kb_index(spark: SparkSession, tables_dir: str, out_dir: str, embedder=None) -> DataFrame:
    """Embed every knowledge-base document as it is (null as empty) and write the index."""
    embedder = embedder or HashingEmbedder()
    docs = tables.kb_docs(spark, tables_dir)
    indexed = embed_text(docs, "text", embedder)
    index_store.write_index(indexed, out_dir, index_store.IndexMeta(embedder.name, embedder.dim))
    return spark.read.parquet(out_dir)


def build_kb_index_offline(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A vector index over the knowledge-base documents with the offline embedder."""
    out_dir = out_dir or new_run_dir(spark, "kb-index-offline")
    return build_kb_index(spark, tables_dir, out_dir).select("doc_id", "text", "embedding")


def embedded_questions(spark: SparkSession, tables_dir: str, embedder=None) -> DataFrame:
    """Every question with ``query_vec`` from the given embedder (offline by default)."""
    embedder = embedder or HashingEmbedder()
    q = tables.questions(spark, tables_dir).drop("query_vec")
    return embed_text(q, "query", embedder, out_col="query_vec")


def embed_questions_offline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every question embedded by the offline embedder."""
    return embedded_questions(spark, tables_dir).select("query_id", F.col("query_vec").alias("embedding"))


def search_index(spark: SparkSession, index_dir: str, questions: DataFrame, k: int, id_col: str,
                 query_model: str) -> DataFrame:
    """Exact k nearest rows of a stored index, checked against the questions' embedder."""
    index, meta = index_store.load_index(spark, index_dir)
    if meta is not None:
        knn.check_compatible(meta.model, meta.dim, query_model, meta.dim)
    dim = meta.dim if meta is not None else 384
    return knn.knn_search(questions, index, k, item_col=id_col, payload_cols=(), dim=dim)


def semantic_search_offline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two nearest cleaned tickets per question, both sides embedded offline, with their text."""
    embedder = HashingEmbedder()
    index_dir = new_run_dir(spark, "ticket-index-offline")
    build_ticket_index(spark, tables_dir, index_dir, embedder)
    hits = search_index(spark, index_dir, embedded_questions(spark, tables_dir, embedder), 2, "row_id",
                        embedder.name)
    payload = spark.read.parquet(index_dir).select("row_id", "ticket_key", "cleaned_text")
    bound = hit_bound(tables.questions(spark, tables_dir), 2)
    return payload.join(broadcast_bounded(hits, bound), "row_id").select(
        "query_id", "rank", "row_id", "distance", "ticket_key", "cleaned_text"
    )


def kb_search_offline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two nearest knowledge-base documents per question, both sides embedded offline."""
    embedder = HashingEmbedder()
    index_dir = new_run_dir(spark, "kb-index-offline")
    build_kb_index(spark, tables_dir, index_dir, embedder)
    hits = search_index(spark, index_dir, embedded_questions(spark, tables_dir, embedder), 2, "doc_id",
                        embedder.name)
    payload = spark.read.parquet(index_dir).select("doc_id", "text")
    bound = hit_bound(tables.questions(spark, tables_dir), 2)
    return payload.join(broadcast_bounded(hits, bound), "doc_id").select(
        "query_id", "rank", "doc_id", "distance", "text"
    )


def reject_questions(questions: DataFrame, model: str, dim: int) -> DataFrame:
    """``questions`` with ``reason``: why an index of this embedder and dimension can't answer them, or null."""
    value = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return questions.withColumn(
        "reason",
        F.when(F.col("model") != model, "model")
        .when(F.col("embedding").isNull() | (F.size("embedding") != dim), "dimension")
        .when(value, "value"),
    )


def search_ticket_index(spark: SparkSession, index_dir: str, questions: DataFrame, out_dir: str,
                        k: int = 10) -> DataFrame:
    """The k nearest tickets of a stored index for questions that are already embedded.

    Questions of another embedder or dimension, or with a missing or
    non-finite value, are written to ``out_dir/quarantine`` with the reason.
    """
    index, meta = index_store.load_index(spark, index_dir)
    judged = reject_questions(questions, meta.model, meta.dim)
    judged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    asked = judged.where(F.col("reason").isNull()).select(F.col("question_id").alias("query_id"),
                                                          F.col("embedding").alias("query_vec"))
    hits = knn.knn_search(asked, index, k, item_col="row_id", payload_cols=(), dim=meta.dim)
    payload = index.select("row_id", "ticket_key", "cleaned_text")
    return payload.join(broadcast_bounded(hits, hit_bound(asked, k)), "row_id").select(
        F.col("query_id").alias("question_id"), "rank", "row_id", "distance", "ticket_key", "cleaned_text"
    )


def stored_index_search_offline(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Ten nearest tickets for questions embedded elsewhere, from an index that is built only if none is given."""
    out_dir = new_run_dir(spark, "index-search")
    if index_dir is None:
        index_dir = f"{out_dir}/index"
        build_ticket_index(spark, tables_dir, index_dir)
    return search_ticket_index(spark, index_dir, tables.read_table(spark, tables_dir, "question_vectors"), out_dir)


def kb_index_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors, dimension and documents without text of the knowledge-base index."""
    index_dir = new_run_dir(spark, "kb-index-offline")
    build_kb_index(spark, tables_dir, index_dir, HashingEmbedder())
    return spark.read.parquet(index_dir).agg(
        F.count("embedding").alias("vectors"), F.max(F.size("embedding")).alias("dimension"),
        F.count_if(F.col("text").isNull()).alias("documents_without_text"),
    )


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the stored-index jobs above return; the tests compare each job with it.
VALIDATE_TICKET_INDEX_SQL = """
SELECT vec_id, row_id, built_at, embedding
FROM ticket_vectors
WHERE model = 'enc-a384-v2' AND embedding IS NOT NULL AND len(embedding) = 384
  AND len(list_filter(embedding, lambda x: x IS NOT NULL)) = 384
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY built_at DESC, vec_id DESC) = 1
"""


def exact_search_sql(k: int) -> str:
    """The exact k nearest stored vectors per question, squared distance folded left to right."""
    return f"""
WITH idx AS ({VALIDATE_TICKET_INDEX_SQL}),
q AS (
  SELECT query_id, query_vec FROM questions
  WHERE query_vec IS NOT NULL AND len(query_vec) = 384
    AND len(list_filter(query_vec, lambda x: x IS NOT NULL)) = 384
),
pairs AS (
  SELECT q.query_id, idx.vec_id, idx.row_id,
         list_reduce(list_transform(range(1, 385),
                     lambda j: (q.query_vec[j]::DOUBLE - idx.embedding[j]::DOUBLE)
                               * (q.query_vec[j]::DOUBLE - idx.embedding[j]::DOUBLE)),
                     lambda a, b: a + b) AS distance
  FROM q CROSS JOIN idx
)
SELECT query_id, CAST(rank AS BIGINT) AS rank, vec_id, row_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id) AS rank FROM pairs
) WHERE rank <= {k}
"""


KNN_SEARCH_SQL = exact_search_sql(2)
KNN_SEARCH_K10_SQL = exact_search_sql(10)
