"""Find secrets in text: by their usual forms, and by how random a string looks.

Two character Markov models, one of random strings and one of ordinary
identifiers, say how likely a string is under each.  They are trained on all
documents: what the usual forms catch are samples of secrets, and the other long
strings are samples of identifiers.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.text import saved
from ticketlens.session import ship_package

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Other strings to judge: long enough, and more than a number.
STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def known_forms(text: str) -> list[tuple[int, int, int, str]]:
    """``start``, kind, ``end`` and the secret itself for each usual form, in code points."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return found + [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]


def find_strings(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, the spans of usual forms in ``forms`` and the other long strings in ``strings``."""

    def rows(batches):
        for batch in batches:
            forms, strings = [], []
            for text in batch.column("text").to_pylist():
                found = sorted(known_forms(text or ""))
                taken = [(start, end) for start, _, end, _ in found]
                forms.append(found)
                strings.append([(m.start(), 3, m.end(), m[0]) for m in STRING.finditer(text or "")
                                if not m[0].isdigit() and not any(a < m.end() and m.start() < b for a, b in taken)])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
            spans = [pa.array([[dict(zip(("start", "kind", "end", "value"), x, strict=True)) for x in row] for row in column], kind) for column in (forms, strings)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *spans], ["id", "forms", "strings"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return saved(source.mapInArrow(rows, f"id {docs.schema[id_col].dataType.simpleString()}, forms {SPANS}, strings {SPANS}"), "strings")


def steps(value: bytes) -> np.ndarray:
    """Each character with the one before it, as one number; a string starts after a zero."""
    codes = np.frombuffer(b"\0" + value, np.uint8).astype(np.int64)
    return codes[:-1] * 128 + codes[1:]


def train(found: DataFrame) -> tuple[np.ndarray, float]:
    """The log-likelihood ratio of each step, and the ratio from which a string is more likely a secret than not.

    Steps are counted over all samples.  The threshold is the logarithm of how
    much more common identifiers are, so that a rare class needs more evidence.
    """

    def count(batches):
        total = np.zeros((2, 128 * 128), np.int64)
        samples = np.zeros(2, np.int64)
        for batch in batches:
            for k, name in enumerate(("strings", "forms")):
                values = [v.encode() for v in batch.column(name).flatten().field("value").to_pylist()]
                samples[k] += len(values)
                if values:
                    total[k] += np.bincount(np.concatenate([steps(v) for v in values]), minlength=128 * 128)
        flat = np.concatenate([total.ravel(), samples])
        at = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], ["at", "n"])

    rows = found.select("strings", "forms").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    flat = np.zeros(2 * 128 * 128 + 2)
    flat[rows["at"]] = rows["n"]
    tables = flat[:-2].reshape(2, 128, 128) + 0.1
    logs = np.log(tables / tables.sum(axis=2, keepdims=True))
    return (logs[1] - logs[0]).ravel(), float(np.log((flat[-2] + 1) / (flat[-1] + 1)))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans`` (``start``, ``kind``, ``end``, ``value``) of all secrets of each row, by start and kind.

    ``kind`` indexes ``KINDS``; positions are code points, the end exclusive.
    A null or empty text has none.  Usual forms always count, and a further
    string counts if the models call it random.
    """
    ship_package(docs.sparkSession)
    found = find_strings(docs, id_col, text_col)
    ratio, threshold = train(found)
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def judge(batches):
        for batch in batches:
            column = batch.column("strings")
            values = column.flatten().field("value").to_pylist()
            random = np.array([shared.value[steps(v.encode())].sum() > max(threshold, 0) for v in values], bool)
            kept = np.cumsum(np.append(0, random))[column.offsets.to_numpy() - column.offsets[0].as_py()]
            spans = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), column.flatten().filter(pa.array(random)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("forms"), spans], ["id", "forms", "random"])

    kind = found.schema["id"].dataType.simpleString()
    return found.mapInArrow(judge, f"id {kind}, forms {SPANS}, random {SPANS}").select("id", "forms", F.array_sort(F.concat("forms", "random")).alias("spans"))
