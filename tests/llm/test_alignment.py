import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from ticketlens.llm.alignment import align_tokens, align_units, load_tokenizers
from ticketlens.llm.perfect_hash import PerfectHash


@pytest.fixture(scope="module")
def files():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def spans(sizes):
    ends = np.cumsum(sizes).tolist()
    return list(zip([0, *ends], ends))


def expected(texts, files):
    """Every text encoded whole, and every pair of tokens compared that lies near each other."""
    first, second = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    chars = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(c): c for c in chars} | {chr(256 + k): c for k, c in enumerate(c for c in range(256) if c not in chars)}
    found = []
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        bytes_a = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            found.append(([], [], [], []))
            continue
        spans_a, spans_b, links, k = spans(list(map(len, bytes_a))), spans(list(map(len, bytes_b))), [], 0
        for i, (start, end) in enumerate(spans_a):
            while spans_b[k][1] <= start:
                k += 1
            j = k
            while j < len(b) and spans_b[j][0] < end:
                links.append((a[i], b[j]))
                j += 1
        cuts = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        groups = [[",".join(str(i) for i, (_, e) in zip(ids, own) if low < e <= high) for ids, own in ((a, spans_a), (b, spans_b))] for low, high in zip([0, *cuts], cuts)] if len(text) < 3000 else None
        found.append((a, b, links, groups if groups is None else ";".join(map("|".join, groups))))
    counts = Counter(pair for *_, links, _ in found for pair in set(links))
    best = Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [(len(a), len(b), len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), groups) for a, b, links, groups in found]


@pytest.mark.parametrize("most_pairs", [8_000_000, 9_000])
def test_alignment_equals_whole_texts_compared_token_by_token(spark, data_root, files, most_pairs):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    odd = [None, "", " ", "\n", "a  b\n \n\tc ", " lead", "trail  ", "\r\nline; \r\n}\r\n", "no\u00a0break \u3000wide\u2003 em", "▁ mark", "x▁y", "<|endoftext|> <s></s><0x0A>",
           "\x00nul\x1c sep !\x1cb", "\U0001f600 smile\u200d", "it's we'll I'M", "日本語" * 400, "x" * 2500, "same text", "same text"]
    docs = docs.unionByName(spark.createDataFrame([(-k, text) for k, text in enumerate(odd, 1)], docs.schema))
    rows = [tuple(r) for r in docs.collect()]
    want = dict(zip([i for i, _ in rows], expected([text for _, text in rows], files)))
    got = align_tokens(docs, *files, most_pairs=most_pairs).collect()
    assert len(got) == len(rows)
    for r in got:
        n_a, n_b, n_links, n_best, count_sum, groups = want[r.id]
        assert (r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum) == (n_a, n_b, n_links, n_best, count_sum), r.id
        if groups is not None:
            assert r.groups == (groups or "") and r.n_groups == (len(groups.split(";")) if groups else 0)


def test_odd_rows(docs, files):
    got = align_tokens(docs.withColumnRenamed("source", "n_best"), *files).collect()
    assert len(got) == docs.count() and all((r.n_a == 0) == (not r.groups) for r in got)
    assert align_tokens(docs.limit(0), *files).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 100_000).astype(np.uint64))
    number = PerfectHash(keys)
    assert sorted(number(keys)) == list(range(len(keys)))
    assert sum(bits.nbytes for bits, _ in number.levels) * 8 < 4 * len(keys)
    assert len(PerfectHash(keys[:0])(keys[:5])) == 5


def test_groups_of_units(files):
    both = load_tokenizers(*files)
    units = [" hello", "\nab", " straße", "▁x"]
    found = align_units(units, both).group_texts(both.names)
    for unit, groups in zip(units[:3], found):
        assert groups[-1] == ";"
        sides = [[list(map(int, side.split(","))) for side in group.split("|")] for group in groups[:-1].split(";")]
        assert all(b"".join(both.bytes_a[i] for i in a) == b"".join(both.bytes_b[i] for i in b) for a, b in sides)
        assert b"".join(both.bytes_a[i] for a, _ in sides for i in a) == unit.encode()
    assert found[3] is None
    assert align_units([], both).group_texts(both.names) == []
