"""The corpus operators applied to the tables of one folder.

Each function takes the session and the folder, reads ``documents`` and what else it needs
as Parquet, and returns the operator's result for every row, with counts and digests in
place of texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm import alignment, byte_tokens, lines, mixing, near_duplicates, packing, passages, quality, repeats, toxicity, vector_codes, vectors, warc
from branchwise.llm.text import small_batches
from branchwise.sources.stores import output_root

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENS, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, path: str, table: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{path.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, held_out, score and predicted label of every document.

    A fifth of the documents, by a checksum of doc_id, is held out from training.
    """
    docs, labels = read(spark, path, "documents"), read(spark, path, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity.train(docs.where(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Every piece of every document with its place, its sequence and a checksum of its ids."""
    pieces = packing.pack_documents(read(spark, path, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeat_removals(spark: SparkSession, path: str) -> DataFrame:
    """The size of every document, what was removed from it, and a checksum of what is left."""
    out = repeats.without_repeats(read(spark, path, "documents"))
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("bigint")
    return out.select("row.doc_id", size.alias("n_bytes"), F.col("removed").alias("n_removed"), F.col("spans").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def passage_removals(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, the text without passages seen earlier, and the numbers of sentences."""
    out = passages.without_repeated_passages(read(spark, path, "documents"))
    return out.select("row.doc_id", F.col("kept").alias("text"), F.col("sentences").alias("n_sentences"), F.col("removed").alias("n_removed"))


def quality_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """The counts of every document, and whether the base and certified rules keep it."""
    out = quality.quality_verdicts(read(spark, path, "documents"), read(spark, path, "labels"))
    counts = [F.col(f"counts.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return out.select("doc_id", *counts, F.array_contains("rejected_by", "base").alias("base_failed"),
                      (F.size("rejected_by") == 0).alias("kept"), "rejected_by")


def mixed_sources(spark: SparkSession, path: str) -> DataFrame:
    """The block and slot of every document in a mix that evens out the sources."""
    docs = read(spark, path, "documents")
    return mixing.mix_sources(docs, mixing.source_weights(docs)).select("row.doc_id", "source", "block", "slot")


def near_duplicate_classes(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, the smallest doc_id of its class of near copies, and the size of the class."""
    return near_duplicates.near_duplicates(read(spark, path, "documents")).select("doc_id", "class_id", "class_size")


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Writes all pages to new web archives and returns the records read back from them."""
    folder = f"{output_root(spark)}/branchwise/archives/{uuid.uuid4().hex}"
    warc.write_archives(read(spark, path, "pages"), folder)
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The 20 nearest vectors of every row whose vec_id is divisible by 20."""
    return vectors.nearest(read(spark, path, "embeddings"), F.col("vec_id") % 20 == 0)


def boilerplate_lines(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, the text without boilerplate lines, and how many were dropped."""
    out = lines.without_boilerplate(read(spark, path, "documents"))
    return out.select("row.doc_id", F.col("kept").alias("text"), F.col("dropped").alias("n_dropped"))


def byte_encodings(spark: SparkSession, path: str) -> DataFrame:
    """The number of tokens of every document, and checksums of its ids and of the bytes decoded from them."""
    ranks = tokenizer_file(BYTE_RANKS)
    encoded = read(spark, path, "documents").select("doc_id", byte_tokens.token_ids(F.col("text"), ranks).alias("ids"))
    return encoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(byte_tokens.decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Tokens, groups and links of every document between two tokenizers, scored by how common the links are."""
    scores, _ = alignment.aligned(read(spark, path, "documents"), tokenizer_file(BYTE_TOKENS), tokenizer_file(PIECES))
    return scores


def vector_codes_of_all(spark: SparkSession, path: str) -> DataFrame:
    """The code of every vector, its error and that of its label, and a checksum of the codebooks."""
    codes, books = vector_codes.compressed(read(spark, path, "embeddings"))
    return vector_codes.with_label_error(codes).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(vector_codes.checksum(books)).alias("codebooks_sha256"))
