"""Split text into the pieces of a SentencePiece vocabulary by their unigram scores.

The pieces lie in a double-array trie over UTF-8 bytes: two flat arrays that
every task can hold and NumPy can walk for many strings at once.  Pieces never
span the start of a word, so words are solved on their own, and each distinct
word of a batch only once.

Text is taken as it is, without Unicode normalisation, and a space stands in
front of it, as the library adds one.  A character without a piece becomes its
bytes.  So decoding gives back every text exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from ticketlens.llm.text import as_bytes
from ticketlens.session import ship_package

#: A word with all spaces before it: no piece has a space behind another character.
SPACED = re.compile(rb" +[^ ]*")
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass
class Vocabulary:
    """``base`` and ``check`` are the double array: byte ``b`` leads from state ``s`` to ``base[s] + b`` if ``check`` there is ``s``."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray  # id of the piece that ends in a state, or -1
    score: np.ndarray  # by piece id
    byte_ids: np.ndarray
    spellings: list[bytes]

    def step(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The next states, -1 where no piece goes on."""
        to = self.base[states] + data
        return np.where(self.check[to] == states, to, -1)


def load_vocabulary(model_file: str) -> Vocabulary:
    """Pieces and log scores of a model file.

    A file of merges has whole numbers for scores: the order of its pieces.  Their
    probabilities then follow from that order by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    score = np.array([model.get_score(i) for i in ids], np.float64)
    if not np.any(score[plain] % 1):
        rank = np.argsort(np.argsort(-score[plain], kind="stable"))
        share = 1 / (rank + 2.7)
        score[plain] = np.log(share / share.sum())
    bytes_at = {model.id_to_piece(i): i for i in ids if model.is_byte(i)}
    byte_ids = np.array([bytes_at[f"<0x{b:02X}>"] for b in range(256)])
    score[byte_ids] = score[plain].min() - 10
    spellings = [b""] * len(ids)
    for i in plain:
        spellings[i] = model.id_to_piece(i).replace(SPACE_MARK, " ").encode()
    base, check, piece = double_array({spellings[i]: i for i in plain})
    for b, i in enumerate(byte_ids):
        spellings[i] = bytes([b])
    return Vocabulary(base, check, piece, score, byte_ids, spellings)


def double_array(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place each state's children at the first offset where all of them find free slots."""
    trie: dict = {}
    for spelling, i in pieces.items():
        node = trie
        for b in spelling:
            node = node.setdefault(b, {})
        node[-1] = i
    room = 1024 + 3 * sum(map(len, pieces))
    base, check, piece = [0] * room, [-1] * room, [-1] * room
    check[0], lowest, crowded, queue = 0, 256, 256, [(0, trie)]
    for state, node in queue:
        piece[state] = node.pop(-1, -1)
        if not node:
            continue
        while check[lowest] >= 0:
            lowest += 1
        # Single children fill the gaps; families look on from where the last one found room.
        first, at = min(node), lowest if len(node) == 1 else max(lowest, crowded)
        while any(check[at - first + b] >= 0 for b in node):
            at += 1
        if len(node) > 1:
            crowded = at
        base[state] = at - first
        for b, child in node.items():
            check[at - first + b] = state
            queue.append((at - first + b, child))
    return np.array(base), np.array(check), np.array(piece)


class Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


def distinct_units(texts: list[bytes]) -> tuple[list[bytes], list[np.ndarray]]:
    """The distinct words of the texts, each with the spaces before it, and each text as indexes into them."""
    known = Numbers()
    rows = []
    for text in texts:
        text = b" " + text if text else text
        units = SPACED.findall(text) if b"  " in text else text.split(b" ")[1:]
        rows.append(np.fromiter(map(known.__getitem__, units), np.int64, len(units)))
    # Words split at single spaces lost theirs; those cut out with several kept them.
    return [unit if unit.startswith(b" ") else b" " + unit for unit in known], rows


def best_pieces(units: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi over all units at once: the piece ids of all units in a row, and their number in each unit.

    The units lie side by side, the longest first, so that the nodes of one
    position are neighbours.  Of splits with equal scores the one with the
    longer last piece wins.
    """
    lengths = np.fromiter(map(len, units), np.int64, len(units))
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    longest = int(lengths.max(initial=0))
    reach = np.searchsorted(-lengths, -np.arange(longest + 2), "right")  # units with so many bytes or more
    base = np.cumsum(reach) - reach
    spot = np.repeat(np.arange(longest), reach[1:-1])
    unit = np.arange(len(spot)) - np.repeat(np.cumsum(reach[1:-1]) - reach[1:-1], reach[1:-1])
    offsets = np.cumsum(lengths) - lengths
    flat = np.frombuffer(b"".join(units[i] for i in order), np.uint8)
    data = np.zeros(int(reach.sum()), np.int64)
    data[base[spot] + unit] = flat[offsets[unit] + spot]

    byte = vocabulary.byte_ids[data[base[spot] + unit]]
    found, state, depth = [(1, spot, unit, byte)], np.zeros(len(spot), np.int64), 0
    while len(spot):
        state = vocabulary.step(state, data[base[spot + depth] + unit])
        depth += 1
        alive = state >= 0
        spot, unit, state = spot[alive], unit[alive], state[alive]
        piece = vocabulary.piece[state]
        ends = piece >= 0
        found.append((depth, spot[ends], unit[ends], piece[ends]))
        more = spot + depth < lengths[unit]
        spot, unit, state = spot[more], unit[more], state[more]

    best = np.full(len(data), -np.inf)
    best[: len(units)] = 0
    chosen, length = np.zeros(len(data), np.int32), np.zeros(len(data), np.int32)
    parts = []
    for k, (depth, spot, unit, piece) in enumerate(found):
        cuts = np.flatnonzero(np.diff(spot, prepend=-1))
        stops = [*cuts[1:], len(spot)] if len(spot) else []
        parts += [(int(spot[a]), -k, depth, unit[a:b], piece[a:b]) for a, b in zip(cuts, stops, strict=True)]
    for at, _, depth, unit, piece in sorted(parts, key=lambda part: part[:2]):
        total = best[base[at] + unit] + vocabulary.score[piece]
        to = base[at + depth] + unit
        better = total > best[to]
        to = to[better]
        best[to], chosen[to], length[to] = total[better], piece[better], depth

    turns, at, unit = [], lengths.copy(), np.arange(len(units))
    while len(unit := unit[at[unit] > 0]):
        node = base[at[unit]] + unit
        turns.append((unit, chosen[node]))
        at[unit] -= length[node]
    counts = np.zeros(len(units), np.int64)
    for unit, _ in turns:
        counts[order[unit]] += 1
    stops, pieces = np.cumsum(counts), np.empty(int(counts.sum()), np.int64)
    for k, (unit, piece) in enumerate(turns):
        pieces[stops[order[unit]] - 1 - k] = piece
    return pieces, counts


def encode_batch(texts: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all texts in a row, and the end of each text."""
    units, rows = distinct_units(texts)
    pieces, counts = best_pieces(units, vocabulary)
    starts = np.cumsum(counts) - counts
    flat = np.concatenate(rows) if rows else np.empty(0, np.int64)
    sizes = counts[flat]
    before = np.cumsum(sizes) - sizes
    ids = pieces[np.arange(sizes.sum()) - np.repeat(before - starts[flat], sizes)]
    return ids, np.cumsum([0, *(int(counts[row].sum()) for row in rows)])


def encode(docs: DataFrame, model_file: str, text_col: str = "text", into: str = "pieces") -> DataFrame:
    """``docs`` with the piece ids of the text in ``into``; a null or empty text has none."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))
    docs = docs.drop(into)

    def rows(batches):
        for batch in batches:
            # A batch of texts can be large; its words are solved two MB at a time.
            for part in slices(batch, text_col):
                ids, ends = encode_batch(as_bytes(part.column(text_col)), shared.value)
                yield part.append_column(into, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())))

    return docs.mapInArrow(rows, with_column(docs, into, "array<int>"))


def with_column(docs: DataFrame, name: str, kind: str) -> str:
    """The schema of ``docs`` and one more column."""
    return ", ".join([*(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema), f"`{name}` {kind}"])


def slices(batch: pa.RecordBatch, name: str, most: int = 2_000_000):
    """``batch`` in parts with about ``most`` bytes of text or piece ids in column ``name``, one row at least."""
    column = batch.column(name)
    length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    sizes = np.cumsum(pc.fill_null(length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def decode(docs: DataFrame, model_file: str, pieces_col: str = "pieces", into: str = "decoded") -> DataFrame:
    """``docs`` with the text that the piece ids spell, without the space in front; null ids give a null."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file).spellings)
    docs = docs.drop(into)

    def rows(batches):
        for batch in batches:
            # A batch can hold many millions of ids, so few rows become text at once.
            for part in slices(batch, pieces_col, 500_000):
                rows = (None if not row.is_valid else row.values.to_numpy().tolist() for row in part.column(pieces_col))
                texts = [None if ids is None else b"".join(map(shared.value.__getitem__, ids))[1:].decode(errors="replace") for ids in rows]
                yield part.append_column(into, pa.array(texts, pa.string()))

    return docs.mapInArrow(rows, with_column(docs, into, "string"))


def count_tokens(docs: DataFrame, model_file: str, text_col: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of pieces of the best split; a null or empty text has none.

    The distinct words of a batch share a trie, and each of its nodes is scored once.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))
    docs = docs.drop(into)

    def rows(batches):
        for batch in batches:
            counts = []
            for part in slices(batch, text_col):
                units, texts = distinct_units(as_bytes(part.column(text_col)))
                each = count_in_trie(units, shared.value)
                counts += [int(each[text].sum()) for text in texts]
            yield batch.append_column(into, pa.array(counts, pa.int64()))

    return docs.mapInArrow(rows, with_column(docs, into, "long"))


def count_in_trie(units: list[bytes], vocabulary: Vocabulary) -> np.ndarray:
    """Pieces in the best split of each unit, by one forward pass over the trie of all units.

    Level by level, each node gets the walks through the vocabulary that are
    under way at its parent, and one that starts there.
    """
    order = sorted(range(len(units)), key=units.__getitem__)
    lengths = np.fromiter((len(units[i]) for i in order), np.int64, len(units))
    data = np.frombuffer(b"".join(units[i] for i in order), np.uint8).astype(np.int64)
    offsets = np.cumsum(lengths) - lengths
    result, rows, node = np.zeros(len(units), np.int64), np.flatnonzero(lengths), np.zeros(int((lengths > 0).sum()), np.int64)
    score, pieces = np.zeros(1), np.zeros(1, np.int64)
    at, state, from_score, from_pieces = (np.empty(0, kind) for kind in (np.int64, np.int64, np.float64, np.int64))
    depth = 0
    while len(rows):
        byte = data[offsets[rows] + depth]
        new = np.append(True, (node[1:] != node[:-1]) | (byte[1:] != byte[:-1]))
        parent, byte, child = node[new], byte[new], np.cumsum(new) - 1
        # The walks at a parent, the longest first, then the one that starts there.
        at = np.append(at, np.arange(len(score)))
        state, from_score, from_pieces = np.append(state, np.zeros(len(score), np.int64)), np.append(from_score, score), np.append(from_pieces, pieces)
        by_node = np.argsort(at, kind="stable")
        many = np.bincount(at, minlength=len(score))
        starts = np.cumsum(many) - many
        sizes = many[parent]
        at = np.repeat(np.arange(len(parent)), sizes)
        walk = by_node[np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes - starts[parent], sizes)]
        from_score, from_pieces, state = from_score[walk], from_pieces[walk], vocabulary.step(state[walk], byte[at])
        alive = state >= 0
        at, state, from_score, from_pieces = at[alive], state[alive], from_score[alive], from_pieces[alive]
        piece = vocabulary.piece[state]
        ends = np.flatnonzero(piece >= 0)
        # A byte of its own always ends here; candidates of a node stand together, longest piece first.
        nodes = np.append(at[ends], np.arange(len(parent)))
        scores = np.append(from_score[ends] + vocabulary.score[piece[ends]], score[parent] + vocabulary.score[vocabulary.byte_ids[byte]])
        counts = np.append(from_pieces[ends], pieces[parent]) + 1
        best = np.lexsort((np.arange(len(nodes)), -scores, nodes))
        best = best[np.append(True, np.diff(nodes[best]) > 0)]
        score, pieces = scores[best], counts[best]
        depth += 1
        done = lengths[rows] == depth
        result[rows[done]] = pieces[child[done]]
        rows, node = rows[~done], child[~done]
    back = np.empty(len(units), np.int64)
    back[order] = result
    return back
