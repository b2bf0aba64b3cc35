"""The operators bound to a folder of tables: each function takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from personae.llm import (byte_bpe, hard_negatives, language_id, line_dedup, near_dedup, nearest_vectors, packing, phrases,
                          quality_rules, token_counts, token_files, url_filter)
from personae.llm.text import tokenizer_path
from personae.session import fresh_name, shared_dir

WORD_BPE, BYTE_BPE, PIECES = "word_bpe_49k.json", "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"


# Hosts and paths that are known to be wanted or not.
URL_RULES = {"net/": url_filter.BLOCK, "example.net/en/": url_filter.ALLOW,
             "example.com/de/": url_filter.BLOCK, "org/fr/": url_filter.ALLOW}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what dropping lines found in three documents or more leaves of it."""
    return (line_dedup.drop_repeated_lines(read_documents(spark, data_dir))
            .select("document.doc_id", "n_lines", "n_dropped",
                    F.sha2(F.coalesce("document.text", F.lit("")).cast("binary"), 256).alias("kept_sha256")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed whole into sequences of 2,048 tokens."""
    return packing.pack_documents(read_documents(spark, data_dir), tokenizer_path(WORD_BPE))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A third of the documents, by the checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with models learned from those not held out."""
    documents = read_documents(spark, data_dir)
    vocabulary = tokenizer_path(PIECES)
    models = language_id.learn_languages(documents.where(~held_out()), vocabulary)
    return (language_id.identify_languages(documents, models, vocabulary)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 85 % or more common three-word shingles."""
    return near_dedup.near_duplicates(read_documents(spark, data_dir), words_each=3, threshold=0.85)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality metrics of every document and whether it is kept."""
    return quality_rules.judge_documents(read_documents(spark, data_dir))


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes they decode to."""
    ranks = tokenizer_path(BYTE_BPE)
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(read_documents(spark, data_dir), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files and read back their places and checksums."""
    path = f"{shared_dir(spark)}/personae/tokens/{fresh_name('documents')}"
    token_files.write_token_files(read_documents(spark, data_dir), path, tokenizer_path(WORD_BPE))
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    return token_counts.count_tokens(read_documents(spark, data_dir), tokenizer_path(WORD_BPE))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrases.collocations(read_documents(spark, data_dir))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the models."""
    return url_filter.judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with the labels of every seventh one moved on by one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
