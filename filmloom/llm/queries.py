"""Run the corpus operators on the tables in a data directory, each stored as <name>.parquet."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lower, lpad, sha2, size

from filmloom.llm.byte_bpe import decode_tokens, encode_documents
from filmloom.llm.byte_pairs import BytePairs
from filmloom.llm.contamination import find_contamination
from filmloom.llm.corpus import read_table
from filmloom.llm.language_model import score_documents, train_language_model
from filmloom.llm.licenses import scan_licenses
from filmloom.llm.neighbours import build_index, nearest_neighbours
from filmloom.llm.packing import build_training_sequences
from filmloom.llm.quality import score_quality
from filmloom.llm.simhash import near_duplicate_groups, cluster_texts
from filmloom.llm.token_shards import write_token_shards
from filmloom.llm.urls import UrlRule, judge_urls, count_page_words
from filmloom.workspace import new_folder

END_ID = 2
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def tokenizer_file(directory: str | None = None) -> str:
    """Return the path to the corpus vocabulary file in ``directory`` (default: $TOKENIZER_DIR)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def rank_file(directory: str | None = None) -> str:
    """Return the byte-level BPE rank file path in ``directory`` (default: $TOKENIZER_DIR)."""
    return os.path.join(
        directory or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
    )


def token_shard_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards and read back each document's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    shards = write_token_shards(
        docs, new_folder(spark, "tokens"), tokenizer_file(), END_ID
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return shards.documents().select("doc_id", "start", "n_tokens", checksum)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL, using page word counts to segment names in the URL."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, count_page_words(pages), URL_RULES)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), 3, radius=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with a 20% holdout, then score all documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    scores = score_documents(train_language_model(docs.filter(~held_out)), docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, using ``source`` as the host and ``lang`` as the path."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels, host="source", path="lang").drop("content_hash")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2,048 tokens, keeping near-duplicates separate."""
    docs = read_table(spark, data_dir, "documents")
    return build_training_sequences(
        docs, tokenizer_file(), END_ID, 2048, cluster_texts(docs)
    )


def find_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def find_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that copy a benchmark item, with the matched item and its position."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).drop("content_hash")


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE and hash the token ids and decoded bytes."""
    vocabulary = BytePairs.from_file(rank_file())
    encoded = encode_documents(read_table(spark, data_dir, "documents"), vocabulary)
    serialized_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2(decode_tokens("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )
