"""The support desk's Parquet tables and their schemas.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers pass the schema below instead of inferring one, so a column that
changes type upstream fails the read rather than a later stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TICKET_FIELDS = [
    "ticket_key",
    "store_number",
    "status",
    "priority",
    "business_priority",
    "blocked_status",
    "request_status",
    "summary",
    "description",
    "last_comment",
    "resolution",
]

TICKETS_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in TICKET_FIELDS]
    + [
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TICKET_VECTORS_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("built_at", T.TimestampNTZType()),
    ]
)

QUESTIONS_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("preset", T.StringType()),
        T.StructField("asked_at", T.TimestampNTZType()),
        T.StructField("query_vec", T.ArrayType(T.FloatType())),
    ]
)

INSIGHT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("logged_at", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("insight", T.StringType()),
    ]
)

KB_DOCS_SCHEMA = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())]
)

SCHEMAS = {
    "tickets": TICKETS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "ticket_vectors": TICKET_VECTORS_SCHEMA,
    "questions": QUESTIONS_SCHEMA,
    "insight_log": INSIGHT_LOG_SCHEMA,
    "kb_docs": KB_DOCS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tickets")


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


def ticket_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticket_vectors")


def questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "questions")


def insight_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "insight_log")


def kb_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kb_docs")
