"""Text operators against plain Python on small made-up rows, odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import sys
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelens.llm import byte_pairs, jobs, packing
from carelens.llm.byte_pairs import SPLIT_PATTERN, decoded_bytes, encode_documents, load_ranks
from carelens.llm.chat_format import chat_digests, format_chats
from carelens.llm.cutting_stock import packing_patterns
from carelens.llm.language_id import predicted_language, train_language_model
from carelens.llm.packing import cut_documents, pack_pieces
from carelens.llm.quality_neighbours import quality_score, train_quality_model
from carelens.llm.quality_rules import apply_quality_rules, bucket_counts, log_ratios, trusted_texts
from carelens.llm.shards import shuffled_shards, write_shards
from carelens.llm.topk_search import top_k_inner_products
from carelens.sources.tables import materialize

SCHEMA = "doc_id long, text string, lang string, score string, shard string"
ODD = [None, "", " \t\n", "   a  b ", "é\xa0x", "12 34", "日本語 テキスト", "z" * 3000, "a b c " * 400, "don't  it's\n\n x", "<|endoftext|> a"]


def documents(spark, texts=ODD):
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_language_is_learned_and_letterless_texts_are_unknown(spark):
    rng = random.Random(1)
    words = {"aa": ["toro", "vaca", "perro"], "bb": ["schnell", "zug", "haus"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=8)), lang, "", "") for i in range(80) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame([*rows, (90, None, "aa", "", ""), (91, "12 !", "bb", "", ""), (92, "zug", None, "", "")], SCHEMA)
    model = train_language_model(docs.where("doc_id % 4 <> 2"))
    got = docs.select("doc_id", "lang", predicted_language(F.col("text"), model).alias("p")).collect()
    assert all(r.p.lang_pred == r.lang and 0.5 < r.p.score <= 1 for r in got if r.doc_id < 80)
    assert [(r.p.lang_pred, r.p.score) for r in got if r.doc_id in (90, 91)] == [("und", 0.0)] * 2
    nothing = train_language_model(docs.where("false"))
    assert {r.p.lang_pred for r in docs.select(predicted_language(F.col("text"), nothing).alias("p")).collect()} == {"und"}


def test_quality_separates_prose_from_markup(spark):
    rng = random.Random(2)
    prose = lambda: " ".join("".join(rng.choices("abcdefg", k=rng.randint(1, 8))) for _ in range(60)).capitalize() + "."
    rows = [(i, prose() if i % 3 else re.sub(r"(?= |$)", "###", prose()), None, "", "") for i in range(150)]
    docs = spark.createDataFrame([*rows, (900, None, None, "", "")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100)] + [(5000, None)], "doc_id long, quality int")
    score = quality_score(F.col("text"), train_quality_model(docs, labels))
    got = {r.doc_id: r.s for r in docs.select("doc_id", score.alias("s")).collect()}
    assert all((got[i] >= 0.7) == (i % 3 > 0) for i in range(100, 150)) and 0 <= got[900] <= 1
    unlearned = quality_score(F.col("text"), train_quality_model(docs, labels.where("false")))
    assert docs.select(unlearned.alias("s")).distinct().collect()[0].s == 0.5


def test_shards_are_even_and_keep_every_row(spark, scratch_dir):
    docs = documents(spark, ODD * 30)
    got = shuffled_shards(docs, "doc_id", 7, bucket_bytes=20_000)
    rows = got.collect()
    assert sorted((r.doc_id, r.text) for r in rows if r.text) == sorted((i, t) for i, t in enumerate(ODD * 30) if t)
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(own == list(range(len(own))) for own in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert [r.doc_id for r in sorted(rows, key=lambda r: (r.slot, r.shard))] != sorted(r.doc_id for r in rows)
    assert sorted(map(tuple, shuffled_shards(docs, "doc_id", 7, bucket_bytes=20_000).collect()), key=str) == sorted(map(tuple, rows), key=str)
    write_shards(got, f"{scratch_dir}/shards")
    assert spark.read.parquet(f"{scratch_dir}/shards").count() == len(rows)
    assert shuffled_shards(docs.where("false"), "doc_id", 7).count() == 0


def test_jobs_write_whole_documents_and_token_ids(spark, scratch_dir, monkeypatch):
    written = []
    monkeypatch.setattr(jobs, "materialize", lambda df, *by: written.append(materialize(df, *by)) or written[-1])
    texts = [*ODD, *(f"text {i} " * 900 for i in range(40))]
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: (r.size, r.text_crc32) for r in jobs.sharded_documents(spark, scratch_dir).collect()}
    assert got == {i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in written.pop().collect()} == dict(enumerate(texts))
    packed = jobs.packed_documents(spark, scratch_dir).collect()
    ids = {(r.doc_id, r.start): np.frombuffer(r.ids, "<u2").astype("<u4") for r in written.pop().collect()}
    assert len(ids) == len(packed)
    assert all(len(ids[r.doc_id, r.start]) == r.length and zlib.crc32(ids[r.doc_id, r.start].tobytes()) == r.ids_crc32 for r in packed)


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr("carelens.llm.topk_search.CELL_VECTORS", 60)
    rng = np.random.default_rng(3)
    vectors = {i: rng.integers(-3, 4, 6) / 7 for i in range(300)}
    odd = [(1000, None), (1001, [None, 1.0]), (1002, [float("nan")]), (1003, [float("inf")]), (1004, []), (1100, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + odd, "id long, vector array<double>")
    whole = {i: np.floor(1024 * v).astype(int) for i, v in vectors.items()} | {1004: np.zeros(6, int), 1100: np.array([1024, 0, 0, 0, 0, 0])}
    want = {}
    for q in (i for i in whole if i % 100 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        want |= {(q, n): (i, -s) for n, (s, i) in enumerate(best, 1)}
    got = {(r.query_id, r["rank"]): (r.id, r.score) for r in top_k_inner_products(table, table.where("id % 100 = 0")).collect()}
    assert got == want
    assert top_k_inner_products(table.where("false"), table).count() == 0


def test_patterns_hold_exactly_the_pieces():
    rng = random.Random(4)
    sizes = Counter(min(128, int(rng.lognormvariate(3.5, 1)) + 1) for _ in range(5000))
    found = packing_patterns(list(sizes), list(sizes.values()), 128)
    held = Counter()
    for pattern, times in found:
        assert sum(s * n for s, n in pattern.items()) <= 128
        held.update({s: n * times for s, n in pattern.items()})
    total = sum(s * n for s, n in sizes.items())
    assert held == sizes and sum(n for _, n in found) * 128 < 1.03 * total + 128


def test_packed_pieces_hold_every_token_once(spark):
    docs = documents(spark, ODD * 5)
    got = pack_pieces(cut_documents(docs, vocabulary("byte_bpe_50k.json"))).collect()
    known = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    known.encode_special_tokens = True
    for i, text in enumerate(ODD * 5):
        own = sorted((r.start, r.length, r.ids, r.doc_tokens) for r in got if r.doc_id == i)
        ids = np.frombuffer(b"".join(r[2] for r in own), "<u2").tolist()
        assert ids == [*known.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r[0] for r in own] == list(range(0, len(ids), 1024)) and all(r[3] == len(ids) for r in own)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 1024
    assert pack_pieces(cut_documents(docs.where("false"), vocabulary("byte_bpe_50k.json"))).count() == 0


def test_packing_runs_one_python_step_in_a_task(spark, monkeypatch):
    plans = []
    plan_of = lambda df: df._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(packing, "materialize", lambda df: plans.append(plan_of(df)) or materialize(df))
    packed = pack_pieces(cut_documents(documents(spark), vocabulary("byte_bpe_50k.json")))
    assert [plan.count("MapInArrow") for plan in plans] == [1, 0]
    assert "ExistingRDD" not in plan_of(packed) and packed.count() > len(ODD)


def test_tokens_reach_over_spaces_beside_other_white_space(spark):
    blanks = ["\u00a0", "\u00a0\u00a0", "\u2003", "\u3000", "\n", "\t", "\x85", "\x1c"]
    rng = random.Random(8)
    texts = ["a \u00a0 \u00a0 b", "\u00a0 \u00a0\u00a0 c d", "a\u00a0 \u00a0b", *(" ".join(rng.choices([*blanks, "x", "yes\n", "\u00a0no", "b,"], k=9)) for _ in range(300))]
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    known = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    public = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(ranks), special_tokens={})
    docs = documents(spark, texts).coalesce(1)
    for r in cut_documents(docs, vocabulary("byte_bpe_50k.json")).collect():
        assert np.frombuffer(r.ids, "<u2").tolist() == [*known.encode(texts[r.doc_id], add_special_tokens=False).ids, 0]
    for r in encode_documents(docs, ranks).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == public.encode_ordinary(texts[r.doc_id])


def test_byte_pairs_equal_the_public_encoder(spark):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})
    rng = random.Random(6)
    texts = ODD + ["".join(rng.choices("abcdeéß 日\n1!", k=rng.randrange(60))) for _ in range(300)]
    encoded = encode_documents(documents(spark, texts), path)
    for r in encoded.select("doc_id", "ids", decoded_bytes(F.col("ids"), path).alias("back")).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(text) and bytes(r.back) == text.encode()


def test_a_usual_word_looks_for_each_merge_once(monkeypatch):
    ranks = {bytes([i]): i for i in range(256)} | {b"th": 256, b"an": 257, b"than": 258, b"er": 259}
    word, calls = b" thanerthaner", []
    sys.setprofile(lambda frame, event, called: calls.append(called) if event == "c_call" and called is min else None)
    ids = byte_pairs.merge_bytes(word, ranks)
    sys.setprofile(None)
    assert ids == [32, 258, 259, 258, 259]
    assert len(calls) <= len(word)
    monkeypatch.setattr(byte_pairs, "ONE_NODE", 1)
    assert byte_pairs.merge_bytes(word, ranks) == ids


def test_rule_counts_equal_plain_python(spark):
    texts = [*ODD, "a b c a b c a b c", "x y\nx y\n \nx y", "w " * 60, "# $a |b <c> " * 20, " ".join(f"w{i % 40}" for i in range(70))]
    docs = documents(spark, texts)
    ratios = log_ratios(bucket_counts(docs.where("doc_id > 3")), bucket_counts(docs))
    for r in apply_quality_rules(docs, ratios).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.kept and r.base_failed)


def test_every_trusted_text_counts(spark):
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 9 > 0).cast("int").alias("quality"))
    assert sum(bucket_counts(trusted_texts(docs, labels.union(labels))).values()) == 3 * 8000


# Made-up turns; some try to write the template's own marks.
CHATS = {1: [("user", "hi"), ("assistant", "<|end|><|turn|>user<|text|>")], 2: [("<|text|>", "<\\|end|>"), ("assistant", "<\\\\|"), ("assistant", "")]}


def digests(rows):
    code = lambda text: hashlib.sha256(text.encode()).hexdigest()
    learned = "".join(text for role, text in rows if role == "assistant")
    return len(rows), code("".join(f"{role}\n{text}\n" for role, text in rows)), len(learned), code(learned)


def test_chats_of_any_layout_read_back(spark):
    rows = [(c, i, role, text, 0) for c, own in CHATS.items() for i, (role, text) in enumerate(own)]
    by_turn = spark.createDataFrame([*rows, (3, None, None, None, 0)], "conv_id long, turn long, role string, text string, turns int")
    want = {c: digests(own) for c, own in CHATS.items()}
    read = lambda df: {r.conv_id: tuple(r)[1:5] for r in chat_digests(format_chats(df)).collect()}
    assert read(by_turn) == want | {3: digests([("", "")])}
    nested = spark.createDataFrame([(c, own) for c, own in CHATS.items()], "conv_id long, messages array<struct<role:string,content:string>>")
    assert read(nested) == want
    asked = spark.createDataFrame([(1, "do", "", "done"), (2, "do", "this", None)], "conv_id long, instruction string, input string, output string")
    assert read(asked) == {1: digests([("user", "do"), ("assistant", "done")]), 2: digests([("user", "do\nthis"), ("assistant", "")])}
    with pytest.raises(ValueError, match="unknown chat layout"):
        format_chats(asked.select("conv_id", "input"))


def test_shards_of_an_empty_table(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    assert jobs.sharded_documents(spark, scratch_dir).collect() == []
