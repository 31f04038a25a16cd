"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory containing the corpus tables. All stages but the last only filter
``docs`` and preserve its schema. Texts are never truncated, and an empty input produces an empty
output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from pitboard.llm.corpus import read_documents, read_quality_labels
from pitboard.llm.exact_dedup import drop_exact_duplicates
from pitboard.llm.language_id import LanguageModel, filter_by_language
from pitboard.llm.near_dedup import drop_near_duplicates
from pitboard.llm.packing import compute_num_groups, pack_pieces
from pitboard.llm.quality_classifier import QualityModel, filter_by_quality
from pitboard.llm.queries import SEQUENCE_TOKENS, build_checksummed_pieces
from pitboard.llm.staging import run_stages
from pitboard.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose dominant language is one of those in the ``lang`` column.

    Texts that are null or contain no letters are dropped. Rows with a null ``lang`` are excluded
    from training but are still classified.
    """
    return filter_by_language(docs, LanguageModel.fit(docs))


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as good quality. Drop texts that are null or have no words."""
    return filter_by_quality(
        docs, QualityModel.fit(docs, read_quality_labels(spark, sf_dir))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the smallest id. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the smallest id.

    Texts that are null or have no words never match and are always kept.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence.

    A null or empty text yields only the end-of-document token. Only doc_id and text are read.
    """
    return pack_pieces(
        build_checksummed_pieces(docs), SEQUENCE_TOKENS, compute_num_groups(docs)
    )


STAGES = [
    ("language_id", identify_languages),
    ("quality_classifier", classify_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result.

    If ``output`` is set, stage tables are persisted there and an interrupted run resumes from them.
    """
    return run_stages(STAGES, read_documents(spark, sf_dir), sf_dir, output)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="folder for the table of each stage")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    options = parser.parse_args()
    run(build_session(options.master), options.corpus_dir, options.output_dir)


if __name__ == "__main__":
    main()
