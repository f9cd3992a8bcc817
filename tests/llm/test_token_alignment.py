"""Token alignment equals a plain comparison of all byte ranges."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from carelens.llm import jobs
from carelens.llm.token_alignment import PAIR, _run, align, align_documents, score_links
from carelens.llm.vocabularies import byte_level_encoder, piece_encoder

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made-up texts: other scripts, runs of spaces, special tokens' strings, a piece vocabulary's own space sign, control characters.
TEXTS = [
    "The unbelievable tokenizers disagree about antidisestablishmentarianism.",
    "  two  spaces \n\n\t and tabs ",
    "naïve café 日本語 \U0001f600 \x00",
    "<|endoftext|> </s> <0x41>",
    "sign ▁ of a piece",
    "no-break     space",
    "the the the the",
    "x" * 3000,
    "word " * 4000,
    "",
    None,
]


def _ranges(cut: list[bytes]) -> list[tuple[int, int]]:
    ends, end = [], 0
    for token in cut:
        ends.append((end, end := end + len(token)))
    return ends


def _plain(texts: list[str | None]) -> list[tuple]:
    (encode_a, bytes_a), (encode_b, bytes_b) = byte_level_encoder(BYTES), piece_encoder(PIECES)
    docs, counts = [], Counter()
    for text in texts:
        a, b = (encode_a(" " + text), encode_b(text)) if text else ([], [])
        if b"".join(bytes_b[k] for k in b) != (" " + text if text else "").encode():
            a, b = [], []
        in_a, in_b = _ranges([bytes_a[k] for k in a]), _ranges([bytes_b[k] for k in b])
        links, low = [], 0
        for i, (start, end) in enumerate(in_a):
            while in_b[low][1] <= start:
                low += 1
            j = low
            while j < len(in_b) and in_b[j][0] < end:
                links.append((a[i], b[j]))
                j += 1
        counts.update(links)
        both, groups = {e for _, e in in_a} & {e for _, e in in_b}, defaultdict(lambda: ([], []))
        for side, (ids, cut) in enumerate(((a, in_a), (b, in_b))):
            for k, (_, end) in zip(ids, cut):
                groups[min(e for e in both if e >= end) if len(both) < 2000 else end][side].append(str(k))
        text_groups = ";".join(",".join(x) + "|" + ",".join(y) for _, (x, y) in sorted(groups.items()))
        docs.append((len(a), len(b), len(both), links, text_groups))
    best = defaultdict(int)
    for (_, second), n in counts.items():
        best[second] = max(best[second], n)
    return [
        (na, nb, n, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), hashlib.sha256(g.encode()).hexdigest() if g else "")
        for na, nb, n, links, g in docs
    ]


def test_job_equals_all_pairs_of_ranges(spark, scratch_dir):
    rows = [(k, text) for k, text in enumerate(TEXTS * 2)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in jobs.aligned_tokenizers(spark, scratch_dir).collect()}
    assert [found[k] for k, _ in rows] == _plain(TEXTS * 2)
    assert found[4] == (0, 0, 0, 0, 0, 0, ""), "a sign that turns into a space cannot be given back"
    assert found[2][0] > 0 and found[3][0] > 0


def test_encoder_equals_its_own_library():
    own = Tokenizer.from_file(BYTES)
    own.encode_special_tokens = True
    for text in filter(None, TEXTS):
        assert byte_level_encoder(BYTES)[0](text) == own.encode(text, add_special_tokens=False).ids


def test_runs_end_at_the_first_difference():
    a = np.arange(1, 101, dtype=np.int32)
    for length in (0, 1, 2, 3, 7, 8, 9, 50, 99, 100):
        b = np.where(a > length, a + 1000, a).astype(np.int32)
        assert _run(a.tobytes(), b.tobytes(), 0, 0) == length
        assert _run(a.tobytes(), b.tobytes(), 2, 2) == max(length - 2, 0)


def test_irregular_groups_link_what_overlaps():
    last_a, last_b, inner_a, inner_b = align(np.array([1, 4, 5, 6], np.int32), np.array([3, 5, 6], np.int32))
    assert last_a.tolist() == [2, 3] and last_b.tolist() == [1, 2]
    assert list(zip(inner_a.tolist(), inner_b.tolist())) == [(0, 0), (1, 0), (1, 1)]


def test_rare_pairs_are_counted_like_frequent_ones(spark, monkeypatch):
    monkeypatch.setattr("carelens.llm.token_alignment.FREQUENT", 3)
    rows = [(1, [PAIR + 1, 2 * PAIR + 1], [5, 1]), (2, [PAIR + 1, 3 * PAIR + 2], [4, 1]), (3, [4 * PAIR + 2], [1]), (4, [], [])]
    found = score_links(spark.createDataFrame(rows, "id long, pairs array<long>, times array<long>")).collect()
    assert sorted(tuple(r) for r in found) == [(1, 46, 5), (2, 37, 5), (3, 1, 1), (4, 0, 0)]


def test_empty_table_clashing_columns_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert score_links(align_documents(empty, BYTES, PIECES)).collect() == []
    odd = spark.createDataFrame([(None, "a b", "kept", 7), (None, "a b", "kept", 7)], "doc_id long, text string, `other one` string, n_a int")
    found = score_links(align_documents(odd, BYTES, PIECES)).collect()
    assert [(r["doc_id"], r["other one"], r["n_a"], r["n_links"]) for r in found] == [(None, "kept", 2, 2)] * 2
