"""Named jobs over the text tables: each reads them from a folder and returns its result.

Every job takes ``(spark, tables_dir)``; ``tables_dir`` holds ``documents``,
``labels``, ``embeddings``, ``pages`` and ``conversations`` as Parquet. Jobs
that tokenize find the vocabulary files in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.byte_pairs import decoded_bytes, encode_documents
from carelens.llm.exact_dedup import find_repeats
from carelens.llm.jaccard_join import similar_documents
from carelens.llm.language_id import predicted_language, train_language_model
from carelens.llm.packing import cut_documents, pack_pieces, wide_ids
from carelens.llm.page_text import page_texts
from carelens.llm.quality_neighbours import quality_score, train_quality_model
from carelens.llm.quality_rules import apply_quality_rules, bucket_counts, log_ratios, trusted_texts
from carelens.llm.sampling import held_out_fold
from carelens.llm.shards import shuffled_shards
from carelens.llm.token_alignment import align_documents, score_links
from carelens.llm.topk_search import top_k_inner_products
from carelens.llm.whitening import whitened_components
from carelens.sources.tables import materialize

# From this score on, a document counts as one of good quality.
GOOD_QUALITY = 0.7
SHARDS = 40


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds of the documents with a known one."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out_fold("doc_id")))
    found = docs.select("doc_id", held_out_fold("doc_id").alias("held_out"), predicted_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three of four folds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").where(~held_out_fold("doc_id"))
    score = quality_score(F.col("text"), train_quality_model(docs, labels))
    scored = docs.select("doc_id", held_out_fold("doc_id").alias("held_out"), score.alias("score"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def similar_document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents linked by at least 90 % common runs of three words."""
    found = similar_documents(_table(spark, tables_dir, "documents"), width=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id", "n_links")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document goes in training sequences of 1,024 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Write the documents' token ids in training sequences; returns where each piece is, with the checksum of its ids as written."""
    written = materialize(pack_pieces(cut_documents(docs, _vocabulary("byte_bpe_50k.json"))))
    code = F.crc32(wide_ids(F.col("ids"), F.col("length"))).alias("ids_crc32")
    return written.select("doc_id", "start", "length", code, "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write whole documents to shards after a full shuffle; returns where each one is, with its size and checksum as written."""
    sharded = shuffled_shards(_table(spark, tables_dir, "documents"), "doc_id", SHARDS)
    written = materialize(sharded.sortWithinPartitions("shard", "slot"), "shard")
    text = F.coalesce("text", F.lit(""))
    size, code = (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    return written.select("doc_id", size, code, F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors, by integer inner product, of every hundredth embedding."""
    vectors = _table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = top_k_inner_products(vectors, vectors.where("id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-pair encoding of every document, with checksums of its ids and of the text decoded from them."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(_table(spark, tables_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded_bytes(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document and whether it stays, given the labelled good documents."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    trusted = bucket_counts(trusted_texts(docs, _table(spark, tables_dir, "labels")))
    ruled = apply_quality_rules(docs, log_ratios(trusted, bucket_counts(docs)))
    return ruled.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")


def main_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    texts = page_texts(_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document, and how usual their links are."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = align_documents(docs, _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))
    code = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    scored = score_links(aligned.withColumn("groups_sha256", code).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def repeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one of equal text that stays."""
    found = find_repeats(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding."""
    found = whitened_components(_table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))
