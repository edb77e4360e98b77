"""Plain document files: CSV with a header and the columns ``id,text``.

People write these files by hand, so some texts with commas stand unquoted.
Such a record has too many fields, and a reader that fits it to the schema
cuts the text at the comma without a word.  Here the whole record is reported
instead, and the others are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.text import NULL_MARKERS
from ticketlens.sources.csv_export import CSV_READ_OPTIONS, check_input

#: Commas that an unquoted text may have; the parser reserves a few bytes for each.
MOST_FIELDS = 1_000_000


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a file or folder: ``doc_id``, ``text`` and ``corrupt_record``.

    Fields are quoted as in RFC 4180 and may hold line breaks.  A text that is
    empty or a null marker becomes null.  A record that hasn't exactly two fields
    has no text but is in ``corrupt_record`` as it stands in the file.
    """
    check_input(spark, path)
    rows = (
        spark.read.options(**CSV_READ_OPTIONS, columnNameOfCorruptRecord="corrupt_record", maxCharsPerColumn=-1, maxColumns=MOST_FIELDS)
        .schema("doc_id long, text string, corrupt_record string")
        .csv(path)
    )
    text = F.when(F.col("corrupt_record").isNull() & ~F.col("text").isin(NULL_MARKERS), F.col("text"))
    return rows.select("doc_id", text.alias("text"), "corrupt_record")


def ingest_documents(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Read a document file, write readable documents to ``out_dir/documents`` and the others to ``out_dir/quarantine``.

    The file is parsed once.  Returns all records.
    """
    read_documents(spark, path).write.parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    broken = F.col("corrupt_record").isNotNull()
    records.where(~broken).select("doc_id", "text").write.parquet(f"{out_dir}/documents")
    records.where(broken).select("doc_id", "corrupt_record").write.parquet(f"{out_dir}/quarantine")
    return records
