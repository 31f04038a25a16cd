"""Quality rules built on how many documents of a host share a line. Only built-in functions.

Menus, footers and notices recur across a host's pages. Such lines are removed, and a document that
has little else is rejected. Lines travel as hashes, and every count is made per salt first, so
neither a host nor a line that holds a third of all rows meets in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitboard.llm.corpus import null_to_empty, row_key, collapse_whitespace
from pitboard.llm.text_measures import TEXT_METRICS, compute_text_metrics
from pitboard.operators.joins import join_summary
from pitboard.session import shuffle_partitions
from pitboard.sources.scratch import materialize, materialize_job


@dataclass(frozen=True)
class QualityRules:
    """The limits for lines and for documents.

    A line goes if more than ``max_documents`` documents of its host have it. On a small host it
    also goes if more than ``max_host_share`` of them do, and at least ``min_documents``. A document
    is depleted if that removes more than ``max_removed_share`` of its characters. It fails the base
    rules with fewer than ``min_words`` words, or more than ``max_repeat_percent`` in repetitions.
    """

    max_documents: int = 20
    max_host_share: float = 0.1
    min_documents: int = 4
    max_removed_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per input row: doc_id, the text's measures, the verdicts and ``clean_text``.

    ``kept`` is true unless ``base_failed`` or ``depleted``. ``n_removed_lines`` and
    ``removed_chars`` say what went. Lines are compared in lower case, with all digits alike and
    white space evened out; blank lines always stay. A null text counts as empty and fails the base
    rules. Null hosts are one host. Rows that repeat id and text are one document when lines are
    counted, and each gets the same answer. Other columns are ignored. Texts are shuffled only if
    ``clean_text`` is read.
    """
    pages = docs.select(
        row_key(), F.xxhash64(host).alias("host"), null_to_empty("text").alias("text")
    )
    removals = materialize_job(
        docs.sparkSession, lambda: _find_lines_to_remove(pages, rules), "removed-lines"
    )
    measured = compute_text_metrics(
        pages, "row_key", "host", "text", F.length("text").alias("chars")
    )

    words = F.col("n_words")
    removed_chars = F.zeroifnull("removed_chars")
    removed = F.coalesce("positions", F.array().cast("array<int>"))
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * words
    base_failed = (words < rules.min_words) | is_repetitive
    depleted = removed_chars > rules.max_removed_share * F.col("chars")
    return measured.join(removals, ["row_key", "host"], "left").select(
        F.col("row_key.doc_id").alias("doc_id"),
        *TEXT_METRICS,
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        F.size(removed).cast("long").alias("n_removed_lines"),
        removed_chars.alias("removed_chars"),
        _remove_lines(F.col("text"), removed).alias("clean_text"),
    )


def _find_lines_to_remove(pages: DataFrame, rules: QualityRules) -> DataFrame:
    """For each document that loses lines: their positions and their characters in all."""
    salts = shuffle_partitions(pages.sparkSession)
    lines = materialize(_hash_lines(pages), "lines").withColumn(
        "salt", F.pmod(F.xxhash64("row_key"), F.lit(salts))
    )
    host_sizes = (
        lines.filter(F.col("position") == 0)
        .groupBy("host")
        .agg(F.count_distinct("row_key").alias("host_documents"))
    )
    documents = F.col("documents")
    is_widespread = documents > rules.max_host_share * F.col("host_documents")
    recurring = (
        lines.dropna(subset="line")
        .groupBy("host", "line", "salt")
        .agg(F.count_distinct("row_key").alias("documents"))
        .withColumn(
            "documents", F.sum(documents).over(Window.partitionBy("host", "line"))
        )
        .filter((documents > rules.max_documents) | (documents >= rules.min_documents))
    )
    frequent = (
        join_summary(recurring, host_sizes, ["host"])
        .filter((documents > rules.max_documents) | is_widespread)
        .select("host", "line", "salt")
    )
    return (
        lines.join(materialize(frequent, "frequent-lines"), frequent.columns, "semi")
        .select("row_key", "host", "position", "chars")
        .distinct()
        .groupBy("row_key", "host")
        .agg(
            F.collect_list("position").alias("positions"),
            F.sum("chars").alias("removed_chars"),
        )
    )


def _hash_lines(pages: DataFrame) -> DataFrame:
    """A row per line with the hash of its normal form, or null for a blank line."""
    normal = F.regexp_replace(
        F.lower(F.trim(collapse_whitespace("line"))), "[1-9]", "0"
    )
    hashed = F.when(F.col("normal") != "", F.xxhash64("normal"))
    lines = F.posexplode(F.split("text", "\n")).alias("position", "line")
    return (
        pages.select("row_key", "host", lines)
        .withColumns({"chars": F.length("line"), "normal": normal})
        .select("row_key", "host", "position", "chars", hashed.alias("line"))
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def remaining(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
        return F.array_join(F.transform(kept, lambda position: lines[position]), "\n")

    # Passing the lines through a lambda has the text split once, not once for every line.
    return F.transform(F.array(F.split(text, "\n")), remaining)[0]
