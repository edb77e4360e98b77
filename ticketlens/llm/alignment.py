"""Align the tokens that two tokenizers make of the same texts.

Tokenizer A is a byte-level BPE, B a SentencePiece model with byte fallback.
Where tokens of both end at the same byte, they cut the text into groups.
Tokens whose bytes overlap are linked; a pair of ids counts in how many documents
it is linked, which tells which token of B stands best for one of A.

The first pass over the texts gathers the linked pairs.  A minimal perfect hash
numbers the distinct ones, so that their counts are dense vectors, which tasks
add up in a tree.  The second pass aligns the texts again and looks counts up.

Neither tokenizer joins a space or newline to what is before it.  Texts are cut
there, and each distinct unit is aligned once for many texts.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.perfect_hash import PerfectHash
from ticketlens.llm.text import distinct, saved, text_key
from ticketlens.llm.unigram import SPACE_MARK, slices
from ticketlens.session import ship_package

#: Unicode white space but for the space and the newline.
OTHER_SPACE = r"\t\x0b-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A unit: white space, then text up to the next space or newline that follows a visible character.
SPACE = rf"[ \n{OTHER_SPACE}]"
VISIBLE = rf"[^ \n{OTHER_SPACE}]"
UNIT = re.compile(rf"{SPACE}*+{VISIBLE}++(?:[{OTHER_SPACE}]{SPACE}*+{VISIBLE}*+)*+|{SPACE}++")
#: What the byte-level tokenizer never merges across.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Units kept from text to text before a task begins anew.
MOST_UNITS = 300_000
#: Units encoded as one text.
STRETCH = 2_000
#: Pairs with counts that a task holds at once (about 17 bytes each).
MOST_PAIRS = 8_000_000
BLOCK = 65_536


class Tokenizers:
    """Both tokenizers, with the bytes that each of their tokens stands for."""

    def __init__(self, byte_file: str, piece_file: str):
        with open(byte_file) as file:
            model = json.load(file)["model"]
        # Printable characters stand for their own byte, characters from 256 on for the others in order.
        plain = [b for b in range(256) if chr(b).isprintable() and b != 32]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        spelled = lambda name: bytes(map(byte_of.__getitem__, name))
        merged = [model["vocab"]["".join(merge.split(" ") if isinstance(merge, str) else merge)] for merge in model["merges"]]
        if merged != list(range(256, 256 + len(merged))):
            raise ValueError(f"{byte_file} doesn't number its tokens in the order of their merges")
        # Special tokens lie outside the merges, so their names in a text are plain text.
        ranks = {spelled(name): i for name, i in model["vocab"].items() if i < 256 + len(merged)}
        self.bytewise = tiktoken.Encoding("bytewise", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.bytes_a = sorted(ranks, key=ranks.get)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any(re.search(f"\n|[^{SPACE_MARK}]{SPACE_MARK}", name) for name in names):
            raise ValueError(f"{piece_file} has pieces that go on over a space or newline")
        self.bytes_b = [bytes([int(name[3:-1], 16)]) if self.pieces.is_byte(i) else name.replace(SPACE_MARK, " ").encode() for i, name in enumerate(names)]
        self.sizes_a, self.sizes_b = (np.fromiter(map(len, spelled), np.int64, len(spelled)) for spelled in (self.bytes_a, self.bytes_b))
        #: Every id with a comma behind it, then with a bar, then with a semicolon.
        self.names = pa.array([f"{i}{sign}" for sign in ",|;" for i in range(max(len(ranks), len(names)))], pa.large_string())

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """The ids of both, or None if the tokens of one don't spell the text."""
        a = self.bytewise.encode_ordinary(text)
        # The model puts a space in front, which a newline keeps apart from the text.
        b = self.pieces.encode("\n" + text)[2:]
        spelled = text.encode()
        return (a, b) if b"".join(map(self.bytes_a.__getitem__, a)) == spelled == b"".join(map(self.bytes_b.__getitem__, b)) else None

    def encode_units(self, units: list[str]) -> list[tuple[list[str], tuple[list[int], list[int]] | None]]:
        """Units, those that stand alone last, and the ids of both tokenizers; the others are encoded as one text."""
        joined = bisect_left(units, True, key=stands_alone)
        stretches = [units[k : min(k + STRETCH, joined)] for k in range(0, joined, STRETCH)] + [[unit] for unit in units[joined:]]
        found = [(stretch, self.encode("".join(stretch))) for stretch in stretches]
        for k, (stretch, ids) in reversed(list(enumerate(found))):
            if ids is None:
                found[k : k + 1] = [([unit], self.encode(unit)) for unit in stretch]
        return found


def stands_alone(unit: str) -> bool:
    """Whether a unit can't be encoded with others around it."""
    return unit[0] not in " \n" or unit[-1].isspace() or SPACE_MARK in unit


@cache
def load_tokenizers(byte_file: str, piece_file: str) -> Tokenizers:
    """Loaded once per Python worker."""
    return Tokenizers(byte_file, piece_file)


@dataclass
class Aligned:
    """Units side by side: their tokens, links and groups, and how many of each lie up to the end of a unit."""

    good: np.ndarray  # whether the tokens of both spell the unit
    a: np.ndarray
    b: np.ndarray
    link_a: np.ndarray  # A's id in each link
    pairs: np.ndarray  # both ids in each link, as one number
    cuts: list[np.ndarray]  # tokens of A and of B up to the end of each group
    ends: np.ndarray  # per unit: tokens of A, tokens of B, groups and links up to its end

    def group_texts(self, names: pa.Array) -> list[str | None]:
        """The groups of each unit, each with a semicolon behind it, or None if the unit isn't spelled; ``names`` is ``Tokenizers.names``."""
        (to_a, to_b), ids = self.cuts, len(names) // 3
        # A group's tokens of A come first, then those of B; the last of each has another sign behind it.
        order = np.empty(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + np.repeat(np.append(0, to_b)[:-1], np.diff(to_a, prepend=0))] = self.a
        order[np.arange(len(self.b)) + np.repeat(to_a, np.diff(to_b, prepend=0))] = self.b
        order[to_a + np.append(0, to_b)[:-1] - 1] += ids
        order[to_a + to_b - 1] += 2 * ids
        written = names.take(pa.array(order))
        _, places, letters = written.buffers()
        ends = np.frombuffer(places, np.int64, len(order) + 1)[np.append(0, self.ends[:, :2].sum(1))]
        texts = pa.LargeStringArray.from_buffers(len(self.good), pa.py_buffer(ends), letters).to_pylist()
        return [text if spelled else None for text, spelled in zip(texts, self.good.tolist())]


def align_units(units: list[str], both: Tokenizers) -> Aligned:
    """Align units, those that stand alone last."""
    encoded = both.encode_units(units)
    a, b = (np.array(list(chain.from_iterable(ids[k] for _, ids in encoded if ids)), np.int64) for k in (0, 1))
    good = np.repeat([ids is not None for _, ids in encoded], [len(stretch) for stretch, _ in encoded]) if units else np.empty(0, bool)
    ends_a, ends_b = np.cumsum(both.sizes_a[a]), np.cumsum(both.sizes_b[b])
    unit_ends = np.cumsum(np.where(good, pc.binary_length(pa.array(units, pa.string()).cast(pa.binary())).to_numpy(), 0))
    # Between two neighbouring ends lies the overlap of exactly one token of A with one of B.
    ends = distinct(np.append(ends_a, ends_b))
    in_a, in_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
    common = np.flatnonzero((ends_a[in_a] == ends) & (ends_b[in_b] == ends))
    link_ends = np.searchsorted(ends, unit_ends, "right")
    ends_of = [np.searchsorted(ends_a, unit_ends, "right"), np.searchsorted(ends_b, unit_ends, "right"), np.searchsorted(common, link_ends), link_ends]
    return Aligned(good, a, b, a[in_a], a[in_a] * len(both.sizes_b) + b[in_b], [in_a[common] + 1, in_b[common] + 1], np.stack(ends_of, 1))


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each run of rows that ends before the given ones."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, 0, np.int64)])[ends]
    return np.diff(total, axis=0, prepend=np.zeros_like(total[:1]))


def unit_rows(part: pa.RecordBatch, known: dict[str, int]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Units not known yet, and every text's units as rows of ``known``, with the ends of the texts."""
    texts = [UNIT.findall(" " + text) if text else [] for text in part.column("text").to_pylist()]
    every = list(chain.from_iterable(texts))
    new = sorted((unit for unit in dict.fromkeys(every) if unit not in known), key=stands_alone)
    known.update(zip(new, range(len(known), len(known) + len(new))))
    return new, np.fromiter(map(known.__getitem__, every), np.int64, len(every)), np.cumsum([len(text) for text in texts], dtype=np.int64)


def expand(rows: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of all links of the given units, and how many each has."""
    starts = np.append(0, ends)[rows]
    sizes = ends[rows] - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes), sizes


def add_counts(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Counts by pair, added up."""
    pairs, place = np.unique(np.concatenate([pairs for pairs, _ in found]), return_inverse=True)
    totals = np.zeros(len(pairs), np.int64)
    np.add.at(totals, place, np.concatenate([n for _, n in found]))
    return pairs, totals


def linked_pairs(docs: DataFrame, files: tuple[str, str]) -> DataFrame:
    """In how many documents of a task each pair of ids is linked: ``pair`` and ``n``."""

    def count(batches):
        both, known, found = load_tokenizers(*files), {}, []
        pairs, ends, good = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
        for batch in batches:
            for part in slices(batch, "text"):
                if len(known) > MOST_UNITS:
                    known, pairs, ends, good = {}, pairs[:0], ends[:0], good[:0]
                new, rows, stops = unit_rows(part, known)
                more = align_units(new, both)
                ends = np.append(ends, len(pairs) + more.ends[:, 3])
                pairs, good = np.append(pairs, more.pairs), np.append(good, more.good)
                doc = np.repeat(np.arange(len(part)), np.diff(stops, prepend=0))
                whole = np.bincount(doc[~good[rows]], minlength=len(part)) == 0
                units = np.unique((doc[whole[doc]] << 32) + rows[whole[doc]])
                links, sizes = expand(units & 0xFFFFFFFF, ends)
                # Once for each document, then how many documents have the pair.
                once = np.unique((np.repeat(units >> 32, sizes) << 32) + pairs[links]) & 0xFFFFFFFF
                found.append(np.unique(once, return_counts=True))
                if sum(len(pairs) for pairs, _ in found) > MOST_PAIRS // 4:
                    found = [add_counts(found)]
                    if len(found[0][0]) > MOST_PAIRS // 8:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found.pop()], ["pair", "n"])
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in add_counts(found)], ["pair", "n"])

    return docs.select("text").mapInArrow(count, "pair long, n long")


@dataclass
class PairCounts:
    """Counts of pairs at their perfect hashes, and the pairs themselves to tell others apart."""

    number: PerfectHash
    pairs: np.ndarray
    counts: np.ndarray
    best: np.ndarray  # the highest count of each id of A

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs are here, and their counts (0 for others)."""
        if not len(self.pairs):
            return np.zeros(len(pairs), bool), np.zeros(len(pairs), np.int64)
        at = self.number(pairs.astype(np.uint64))
        here = (at >= 0) & (self.pairs[at] == pairs)
        return here, np.where(here, self.counts[at], 0)


def sum_counts(found: DataFrame, pieces: int) -> PairCounts:
    """The corpus-wide counts: each task fills a dense vector, and blocks of the vectors are added up in two steps."""
    pairs = found.select("pair").distinct().toArrow().column(0).to_numpy()
    number = PerfectHash(pairs.astype(np.uint64))
    shared = found.sparkSession.sparkContext.broadcast(number)

    def fill(batches):
        total = np.zeros(len(pairs_at), np.int64)
        for batch in batches:
            np.add.at(total, shared.value(batch.column(0).to_numpy().astype(np.uint64)), batch.column(1).to_numpy())
        blocks = [total[k : k + BLOCK] for k in range(0, len(total), BLOCK)]
        lane = TaskContext.get().partitionId() % 32
        yield pa.RecordBatch.from_arrays([pa.array([lane] * len(blocks), pa.int32()), pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.list_(pa.int64()))], ["lane", "block", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        total = sum(counts.values.to_numpy() for counts in table.column("counts"))
        return table.slice(0, 1).set_column(2, "counts", pa.array([total], pa.list_(pa.int64())))

    pairs_at = np.empty_like(pairs)
    pairs_at[number(pairs.astype(np.uint64))] = pairs
    schema = "lane int, block int, counts array<bigint>"
    vectors = found.mapInArrow(fill, schema)
    for keys in (["lane", "block"], ["block"]):
        vectors = vectors.groupBy(*keys).applyInArrow(add_up, schema)
    blocks = vectors.orderBy("block").toArrow().column("counts")
    counts = np.concatenate([block.values.to_numpy() for block in blocks]) if len(pairs) else pairs
    best = np.zeros(int(pairs.max(initial=0)) // pieces + 1, np.int64)
    np.maximum.at(best, pairs_at // pieces, counts)
    return PairCounts(number, pairs_at, counts, best)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text", most_pairs: int = MOST_PAIRS) -> DataFrame:
    """How the tokens of both tokenizers lie over each text, with a space in front of it.

    Returns for each document ``id``, ``text_key``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair has the highest count
    of its A id), ``count_sum`` (over all links) and ``groups``, such as
    ``a1,a2|b1;a3|b2,b3`` with the ids of A and B.

    Null and empty texts, and texts that the tokens of one tokenizer don't spell
    exactly, have no tokens: zeros and empty groups.  Repeated rows are
    documents of their own and all count.  Texts are aligned two MB at a time, a longer one by
    itself.  Other columns are left out, whatever their names.  The files must
    lie at the same path on every worker.  If the corpus has more than
    ``most_pairs`` distinct pairs, the second pass runs once for each part of them.
    """
    spark, files = docs.sparkSession, (byte_file, piece_file)
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), F.col(text_col).cast("string").alias("text"))
    found = saved(linked_pairs(rows, files), "pairs")
    parts = max(1, -(-found.select("pair").distinct().count() // most_pairs))
    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()
    rows = rows.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        table = sum_counts(found.where(F.pmod(F.xxhash64(F.expr(f"pair div {pieces}")), F.lit(parts)) == part), pieces)
        if part < parts - 1:
            rows = saved(rows.mapInArrow(add_part(spark.sparkContext.broadcast(table), files, last=False), rows.schema), "aligned")
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(add_part(spark.sparkContext.broadcast(table), files, last=True), f"id {kind}, text_key long, n_best long, count_sum long, n_a long, n_b long, n_groups long, n_links long, groups string")


def add_part(shared, files: tuple[str, str], last: bool):
    """Add what one table of counts says to ``n_best`` and ``count_sum``; the last one replaces the text by the alignment."""

    def look_up(batches):
        both, counts, known, groups, numbers = load_tokenizers(*files), shared.value, {}, [], np.empty((0, 6), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                if len(known) > MOST_UNITS:
                    known, groups, numbers = {}, [], numbers[:0]
                new, rows, stops = unit_rows(part, known)
                more = align_units(new, both)
                here, n = counts.look_up(more.pairs)
                best = here & (n == counts.best[np.minimum(more.link_a, len(counts.best) - 1)])
                own = np.diff(more.ends, axis=0, prepend=np.zeros((1, 4), np.int64))
                numbers = np.concatenate([numbers, np.column_stack([own, sums(np.stack([best, n], 1), more.ends[:, 3])])])
                groups += more.group_texts(both.names)
                total, starts, texts = sums(numbers[rows], stops), [0, *stops.tolist()], []
                for k, row in enumerate(np.split(rows, stops[:-1])):
                    own = list(map(groups.__getitem__, row.tolist()))
                    if None in own:
                        total[k], own = 0, []
                    texts.append("".join(own)[:-1])
                n_best, count_sum = (part.column(name).to_numpy() + total[:, k] for k, name in ((4, "n_best"), (5, "count_sum")))
                kept = ["id", "text_key"] if last else ["id", "text_key", "text"]
                columns = [*(part.column(name) for name in kept), pa.array(n_best), pa.array(count_sum)]
                names = [*kept, "n_best", "count_sum"]
                if last:
                    columns += [*(pa.array(total[:, k]) for k in range(4)), pa.array(texts, pa.string())]
                    names += ["n_a", "n_b", "n_groups", "n_links", "groups"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return look_up
