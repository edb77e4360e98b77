"""Document files keep every record, and a text is never cut at a comma."""

from __future__ import annotations

import pytest

from ticketlens.sources.document_csv import ingest_documents, read_documents


def test_broken_records_are_reported_whole(spark, tmp_path):
    # Made-up records: three have unquoted commas, one has too few fields.
    long = "word, " * 30_000
    records = ['1,"a, b"', "2,a, b", '3,"line\r\nbreak ""quoted"" \\ "', "4,", "5,N/A", '6,""', "7,  kept  ", f"8,{long}", f'9,"{long}"', "10,a, b,c ", "11", '12,"null"', "13,#x"]
    path = tmp_path / "docs.csv"
    path.write_bytes(("id,text\n" + "\n".join(records) + "\n").encode())
    got = {r.doc_id: (r.text, r.corrupt_record) for r in ingest_documents(spark, str(path), str(tmp_path / "out")).collect()}
    assert got == {
        1: ("a, b", None), 2: (None, "2,a, b"), 3: ('line\r\nbreak "quoted" \\ ', None), 4: (None, None), 5: (None, None), 6: (None, None), 7: ("  kept  ", None),
        8: (None, f"8,{long}"), 9: (long, None), 10: (None, "10,a, b,c "), 11: (None, "11"), 12: (None, None), 13: ("#x", None)}
    assert {r.doc_id for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()} == {2, 8, 10, 11}
    assert spark.read.parquet(str(tmp_path / "out/documents")).count() == 9


def test_a_missing_file_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_documents(spark, str(tmp_path / "none.csv"))
