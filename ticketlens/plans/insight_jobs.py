"""From questions to contexts, prompts, answers and the insight log.

Two presets answer a question.  *Basic*: the three nearest tickets, hits
without text skipped, texts joined, the analytical prompt.  *Executive*: the
ten nearest tickets, each text normalised and filtered (symbol-only texts and
texts with under ten ASCII letters dropped, never refilled), joined, a fixed
fallback text when the result is under 100 characters, the summary prompt
cut to the generator's input limit, and the answer appended to the log.

One search with k = 10 serves both presets: the three nearest are the first
three ranks of the ten nearest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions import prompts
from ticketlens.operators import context as ctx
from ticketlens.operators import tokens
from ticketlens.operators.embed import HashingEmbedder
from ticketlens.operators.generate import ExtractiveSummarizer, generate_text
from ticketlens.operators.joins import broadcast_bounded
from ticketlens.plans import search_jobs
from ticketlens.session import new_run_dir
from ticketlens.sources import insight_log, tables

BASIC_K = 3
EXECUTIVE_K = 10


def _questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.questions(spark, tables_dir)


def stage_hits(spark: SparkSession, hits: DataFrame) -> DataFrame:
    """Write search hits once to the shared folder and read them back.

    Hits feed several branches of a job (the two presets, an audit); reading
    the written table keeps the search from running once per branch and cuts
    its lineage, so a lost executor does not send the job back to the search.
    """
    path = new_run_dir(spark, "hits")
    hits.write.parquet(path)
    return spark.read.parquet(path)


def basic_contexts(questions: DataFrame, hits: DataFrame, tickets: DataFrame) -> DataFrame:
    """``query_id, hits_used, context`` from hits of rank 1-3 with cleaned ticket text."""
    top = hits.where(F.col("rank") <= BASIC_K)
    fetched = ctx.fetch_hits(top, tickets, (), search_jobs.hit_bound(questions, BASIC_K))
    return ctx.context_concat(questions, fetched, "cleaned_text")


def executive_contexts(questions: DataFrame, hits: DataFrame, tickets: DataFrame) -> DataFrame:
    """``query_id, hits_used, joined, used_fallback, context`` from the ten nearest hits."""
    staged = ctx.executive_hits(hits.where(F.col("rank") <= EXECUTIVE_K), tickets,
                                max_hits=search_jobs.hit_bound(questions, EXECUTIVE_K))
    return ctx.executive_context(questions, staged)


def context_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each question's three retrieved ticket texts joined into one context."""
    hits = search_jobs.search_stored(spark, tables_dir, BASIC_K)
    return basic_contexts(_questions(spark, tables_dir), hits, tables.tickets(spark, tables_dir))


def context_executive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each question's executive context: ten hits cleaned, filtered, joined, with fallback."""
    hits = search_jobs.search_stored(spark, tables_dir, EXECUTIVE_K)
    return executive_contexts(_questions(spark, tables_dir), hits, tables.tickets(spark, tables_dir)).select(
        "query_id", "hits_used", "joined", "used_fallback", "context"
    )


def executive_hit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question, how many of the ten nearest tickets each executive filter removed."""
    hits = search_jobs.search_stored(spark, tables_dir, EXECUTIVE_K)
    questions = _questions(spark, tables_dir)
    hits = stage_hits(spark, hits)
    staged = ctx.executive_hits(hits, tables.tickets(spark, tables_dir),
                                max_hits=search_jobs.hit_bound(questions, EXECUTIVE_K))
    return ctx.executive_audit(questions, hits, staged)


def context_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic contexts with too-short ones replaced by the fixed fallback text, flagged."""
    return ctx.context_fallback(context_basic(spark, tables_dir)).select("query_id", "used_fallback", "context")


def context_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 800 characters of each basic context, with its full length."""
    return ctx.context_preview(context_basic(spark, tables_dir)).select("query_id", "preview", "context_chars")


def offline_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extractive stand-in answer: the three best sentences of each basic context."""
    contexts = context_basic(spark, tables_dir)
    return generate_text(contexts, "context", ExtractiveSummarizer(), "summary").select("query_id", "summary")


def render_prompt_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each basic context in the analytical prompt (drivers of time to resolve, patterns, causes)."""
    contexts = context_basic(spark, tables_dir)
    return contexts.select("query_id", "context", prompts.render(prompts.ANALYTICAL_TEMPLATE).alias("prompt"))


def render_prompt_executive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each executive context in the summary prompt (findings, causes, 2-3 recommendations)."""
    contexts = context_executive(spark, tables_dir)
    return contexts.select("query_id", "context", prompts.render(prompts.EXECUTIVE_TEMPLATE).alias("prompt"))


def preset_contexts(spark: SparkSession, tables_dir: str, questions: DataFrame | None = None,
                    index: DataFrame | None = None, cleaned: DataFrame | None = None) -> DataFrame:
    """``query_id, query, preset, context``: each question's context by its own preset.

    One search (k = 10) and one lookup of cleaned ticket text serve both
    presets: the hits with their cleaned text are written once, so the ticket
    table is scanned once whatever the mix of presets.  ``index`` (the valid
    stored vectors) and ``cleaned`` (``row_id, cleaned_text`` of the tickets
    that clean to a non-empty text) may be passed in when they are already
    stored, as a stream does for its micro-batches.
    """
    questions = questions if questions is not None else _questions(spark, tables_dir)
    index = index if index is not None else search_jobs.stored_index(spark, tables_dir)
    hits = stage_hits(spark, search_jobs.knn.knn_search(
        questions, index, EXECUTIVE_K, item_col="vec_id", payload_cols=("row_id",),
    ))
    bound = search_jobs.hit_bound(questions, EXECUTIVE_K)
    if cleaned is None:
        fetched = ctx.attach_cleaned_text(hits, tables.tickets(spark, tables_dir), bound)
    else:
        fetched = cleaned.select("row_id", "cleaned_text").join(broadcast_bounded(hits, bound), "row_id").select(
            *hits.columns, "cleaned_text"
        )
    fetched = stage_hits(spark, fetched)
    basic_q = questions.where(F.col("preset") == "basic")
    exec_q = questions.where(F.col("preset") != "basic")
    basic_hits = fetched.where((F.col("rank") <= BASIC_K) & (F.col("cleaned_text") != ""))
    basic = ctx.context_concat(basic_q, basic_hits, "cleaned_text").select("query_id", "context")
    executive = ctx.executive_context(exec_q, ctx.executive_verdicts(fetched)).select("query_id", "context")
    return questions.select("query_id", "query", "preset").join(basic.unionByName(executive), "query_id")


def truncate_prompt_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each question's prompt by preset, cut to the generator's 512-token input limit.

    ``token_count`` is the length of the whole prompt, before any cut.

    Executive prompts keep their instructions: the context is cut to the
    budget the template leaves.  Basic prompts are cut as a whole, from the right.
    """
    contexts = preset_contexts(spark, tables_dir)
    tok = tokens.WhitespaceTokenizer()
    basic = contexts.where(F.col("preset") == "basic").withColumn(
        "prompt", prompts.render(prompts.ANALYTICAL_TEMPLATE)
    )
    basic = tokens.truncate_tokens(basic, "prompt", tok).select("query_id", "preset", "token_count", "truncated",
                                                                "prompt")
    whole = tok.count(prompts.render(prompts.EXECUTIVE_TEMPLATE))
    executive = tokens.render_within_budget(
        contexts.where(F.col("preset") != "basic").withColumn("token_count", whole), prompts.EXECUTIVE_TEMPLATE,
        tokenizer=tok
    )
    executive = executive.select("query_id", "preset", "token_count", "truncated", "prompt")
    return basic.unionByName(executive)


def offline_answers(spark: SparkSession, tables_dir: str, questions: DataFrame | None = None,
                    index: DataFrame | None = None, cleaned: DataFrame | None = None) -> DataFrame:
    """``query_id, query, preset, context, insight`` with the extractive generator."""
    contexts = preset_contexts(spark, tables_dir, questions, index, cleaned)
    return generate_text(contexts, "context", ExtractiveSummarizer(), "insight").select(
        "query_id", "query", "preset", "context", "insight"
    )


def generate_insights_offline(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Every question answered by its preset with the offline generator; answers logged.

    The answers are written once and read back, so the log append and the
    returned rows share one computation.
    """
    started = dt.datetime.now()
    log_dir = log_dir or new_run_dir(spark, "insight-log")
    staged_dir = f"{log_dir}/_answers"
    offline_answers(spark, tables_dir).write.mode("overwrite").parquet(staged_dir)
    answers = spark.read.parquet(staged_dir)
    insight_log.append_log(answers, f"{log_dir}/log", now=started)
    return answers


def insight_log_append(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """The whole log after one run: every earlier row plus one new row per question."""
    log_dir = log_dir or new_run_dir(spark, "insight-log")
    log_path = f"{log_dir}/log"
    insight_log.seed_log(tables.insight_log(spark, tables_dir), log_path)
    generate_insights_offline(spark, tables_dir, log_dir)
    return insight_log.read_log(spark, log_path)


def insight_log_read(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The log with typed times and a validity flag; unparsable rows quarantined as text."""
    out_dir = out_dir or new_run_dir(spark, "insight-log-read")
    log = tables.insight_log(spark, tables_dir)
    insight_log.invalid_rows(log).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return insight_log.typed_log(log)


def insight_log_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest logged insight per distinct question (case and outer white space ignored)."""
    return insight_log.latest_per_question(tables.insight_log(spark, tables_dir))


def kb_contexts(spark: SparkSession, tables_dir: str, k: int = BASIC_K) -> DataFrame:
    """Basic contexts over the knowledge base: k nearest documents, null texts skipped."""
    embedder = HashingEmbedder()
    index_dir = new_run_dir(spark, "kb-index-offline")
    search_jobs.build_kb_index(spark, tables_dir, index_dir, embedder)
    questions = search_jobs.embedded_questions(spark, tables_dir, embedder)
    hits = search_jobs.search_index(spark, index_dir, questions, k, "doc_id", embedder.name)
    docs = spark.read.parquet(index_dir).select("doc_id", "text")
    bound = search_jobs.hit_bound(questions, k)
    with_text = ctx.fetch_text(hits, docs, "doc_id", max_hits=bound).where(F.col("text").isNotNull())
    return ctx.context_concat(_questions(spark, tables_dir), with_text, "text")


def kb_context_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three nearest knowledge-base documents per question, joined into one context."""
    return kb_contexts(spark, tables_dir)


def generate_kb_answers(spark: SparkSession, tables_dir: str, generator=None) -> DataFrame:
    """The whole knowledge-base job: index, search, context, and one answer drawn from each context."""
    generator = generator or ExtractiveSummarizer()
    answered = generate_text(kb_contexts(spark, tables_dir), "context", generator, "insight")
    return _questions(spark, tables_dir).select("query_id", "query").join(answered, "query_id").select(
        "query_id", "query", "context", "insight", F.lit(generator.name).alias("generator")
    )


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the log readers above return; the tests compare each job with it.
_SQL_LOG_TIME = (
    "CASE WHEN regexp_full_match(logged_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(logged_at, '%Y-%m-%d %H:%M:%S') END"
)

INSIGHT_LOG_READ_SQL = f"""
SELECT {_SQL_LOG_TIME} AS logged_at, query, insight, ({_SQL_LOG_TIME}) IS NOT NULL AS valid
FROM insight_log
"""

INSIGHT_LOG_LATEST_SQL = f"""
WITH typed AS (
  SELECT lower(regexp_replace(query, '^[\\t-\\r\\x1c-\\x1f\\x{{85}}\\p{{Z}}]+|[\\t-\\r\\x1c-\\x1f\\x{{85}}\\p{{Z}}]+$',
                              '', 'g')) AS question,
         {_SQL_LOG_TIME} AS logged_at, insight
  FROM insight_log
)
SELECT question, max(logged_at) AS logged_at, arg_max(insight, (logged_at, insight)) AS insight,
       CAST(count(*) AS BIGINT) AS times_asked
FROM typed WHERE logged_at IS NOT NULL
GROUP BY question
"""
