"""Queries that run each operator on a folder's full ``documents`` table with production settings.

Token ids are reported as checksums, keeping results small enough to store and compare across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.llm.backoff_lm import score_documents
from pitboard.llm.byte_bpe import ByteBpe
from pitboard.llm.corpus import in_fold, read_documents, read_quality_labels
from pitboard.llm.exact_dedup import find_exact_duplicates
from pitboard.llm.language_id import LanguageModel
from pitboard.llm.license_scan import LicenseScanner
from pitboard.llm.line_frequency import apply_quality_rules
from pitboard.llm.near_dedup import find_near_duplicates
from pitboard.llm.packing import tokenize_and_split, compute_num_groups, pack_pieces
from pitboard.llm.piece_cache import TOKEN_DTYPE
from pitboard.llm.quality_classifier import MIN_QUALITY_SCORE, QualityModel
from pitboard.llm.token_store import TokenStore
from pitboard.llm.tokenization import DocumentTokenizer, resolve_vocabulary_path
from pitboard.sources.scratch import scratch_folder

SEQUENCE_TOKENS = 1024


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and language mix, holding out a third to measure accuracy."""
    docs = read_documents(spark, folder)
    held_out = in_fold(1, 3)
    model = LanguageModel.fit(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.predict("text").alias("found")
    )
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.array_join("found.mixture.lang", ",").alias("languages"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its near-duplicate group using two-word shingles."""
    return find_near_duplicates(read_documents(spark, folder), shingle_words=2).drop(
        "row_key"
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses and max coverage, plus the span and coverage of each match."""
    matches = LicenseScanner().scan("text").alias("matches")
    return (
        read_documents(spark, folder)
        .select("doc_id", matches)
        .select(
            "doc_id",
            F.array_join(F.array_sort(F.array_distinct("matches.license")), ",").alias(
                "licenses"
            ),
            F.zeroifnull(F.array_max("matches.coverage")).alias("coverage"),
            "matches",
        )
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is good, holding out a quarter from training."""
    docs = read_documents(spark, folder)
    held_out = in_fold(2, 4)
    model = QualityModel.fit(docs, read_quality_labels(spark, folder).filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with the retained id and the size of its exact-duplicate group."""
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    groups = find_exact_duplicates(read_documents(spark, folder))
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def quality_rule_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and whether it passes after per-source boilerplate removal."""
    return apply_quality_rules(read_documents(spark, folder), host="source").drop(
        "clean_text"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    docs = read_documents(spark, folder)
    pieces = build_checksummed_pieces(docs, tokenizer_dir).drop("ids")
    return pack_pieces(pieces, SEQUENCE_TOKENS, compute_num_groups(docs)).drop(
        "doc_key"
    )


def build_checksummed_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize with the training vocabulary, split to the sequence length and add checksums."""
    path = resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = tokenize_and_split(
        docs, DocumentTokenizer(docs.sparkSession, path, end_id=0), SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "ids", "doc_key"
    )


def stored_tokens(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store, and read every document back from its files by key."""
    output = output or scratch_folder(spark, "tokens")
    path = resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    tokenizer = DocumentTokenizer(spark, path, end_id=2)
    store = TokenStore.open(
        TokenStore.write(read_documents(spark, folder), tokenizer, output).uri
    )
    stored_docs = store.lookup(store.keys(spark), F.col("occurrence"))
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE ids and of the bytes decoded from them."""
    bpe = ByteBpe(
        spark, resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    round_tripped = read_documents(spark, folder).select(
        "doc_id", bpe.round_trip("text").alias("coded")
    )
    return round_tripped.select(
        "doc_id",
        (F.octet_length("coded.ids") / TOKEN_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document under a trigram backoff model of all other documents (leave-one-out)."""
    return score_documents(read_documents(spark, folder))
