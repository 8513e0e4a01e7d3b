"""Ready-made jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns its result.

Tables read: ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``embeddings`` (vec_id,
embedding), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import (
    bpe,
    chat,
    decontamination,
    embeddings,
    html_text,
    language_id,
    merkle,
    prefix_trie,
    sharding,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from hirescope.llm.vocab import vocabulary_file

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
#: Closes each document in token files.
END_ID = 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path for a new folder below the shared checkpoint folder."""
    shared = spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{shared}/{purpose}-{uuid.uuid4().hex}"


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give checksums of its ids and of the decoded text."""
    coded = bpe.encode_documents(table(spark, tables_dir, "documents"), vocabulary_file(BYTE_LEVEL), decode=True)
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and give sizes and checksums of what the result says."""
    vocabulary = vocabulary_file(BYTE_LEVEL)
    formatted = chat.format_conversations(conversations, vocabulary)
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chat.read_conversations(formatted, vocabulary).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars"),
    )


def section_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole document."""
    return token_counts.count_section_tokens(table(spark, tables_dir, "documents"), vocabulary_file(BYTE_LEVEL))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents to token files and list what the files hold for each document."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(table(spark, tables_dir, "documents"), vocabulary_file(WORD_LEVEL), END_ID, path)
    return token_files.read_token_files(spark, path)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its number of near duplicates (cosine of 0.9 or more) and its group."""
    return embeddings.near_duplicate_vectors(table(spark, tables_dir, "embeddings"), min_cosine=0.9)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its similarity fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score; a fixed quarter of the documents is held out of training."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = table(spark, tables_dir, "labels").where(~held_out)
    scored = toxicity.score_texts(docs.select("doc_id", "text"), toxicity.fit(docs, labels))
    return scored.select("row.doc_id", "score").select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.MIN_SCORE).cast("int").alias("predicted"),
    )


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language; a fixed quarter of the documents is held out of training."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language_id.predict(docs, language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def conversation_prefixes(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Every beginning that conversations share, how many do, and what storing it once saves."""
    return prefix_trie.prefix_trie(turns, conv_ids)


def manifest_check(docs: DataFrame) -> DataFrame:
    """Every document's place in the dataset's manifest, and whether a received copy of it is unchanged.

    ``received`` is a struct of the same columns as the other copy shows them.
    """
    fields = "doc_id", "source", "lang", "n_chars", "text"
    own, copy = (merkle.row_digest(*(F.col(prefix + c) for c in fields)) for prefix in ("", "received."))
    proved = merkle.add_proofs(docs.select("doc_id", "lang", own.alias("leaf"), copy.alias("copy_leaf")), "lang", "doc_id")
    return merkle.check_proofs(proved, "copy_leaf").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.col("proof").cast("binary"), 256).alias("proof_sha256"), "folded_root", "verified"
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """A shard and a place in it for every document, with nearly equal bytes in each shard."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("same_text"),
    )
    placed = sharding.shard_by_size(docs.checkpoint(), shards, "size", F.col("same_text"), F.col("doc_id"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = html_text.extract_text(table(spark, tables_dir, "pages"), new_folder(spark, "page-text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "repeated_blocks")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontamination.find_contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
