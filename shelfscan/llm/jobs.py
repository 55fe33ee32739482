"""Jobs of ``(spark, tables_dir)`` that apply the corpus operators to whole tables."""

from __future__ import annotations

import os
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm import quality, toxicity
from shelfscan.llm.bpe import encode_texts
from shelfscan.llm.fingerprints import compare_with_edited
from shelfscan.llm.jaccard import near_duplicate_groups
from shelfscan.llm.lines import remove_repeated_lines
from shelfscan.llm.periods import collapse_runs
from shelfscan.llm.phrases import build_index, find_copied_passages
from shelfscan.llm.resampling import resample
from shelfscan.llm.substrings import remove_repeated_substrings
from shelfscan.llm.tokencounts import count_tokens
from shelfscan.llm.warc import read_archives, write_archives
from shelfscan.workspace import shared_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def sha256_of(column: str) -> Column:
    return F.sha2(F.col(column).cast("binary"), 256)


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many words repeat an earlier document, and a digest of the words kept."""
    kept = remove_repeated_substrings(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", sha256_of("kept").alias("kept_sha256"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its text without the line sequences that occurred before, and how many lines went."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def ranks_content(folder: str | None = None) -> bytes:
    """The byte-level BPE rank file of a tokenizer folder (default: the one that TOKENIZER_DIR names)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many tokens its text has, and digests of the tokens and of the text decoded from them."""
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), ranks_content(), round_trip=True)
    return encoded.select("doc_id", "n_tokens", sha256_of("tokens").alias("ids_sha256"), sha256_of("decoded").alias("decoded_sha256"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the stored web pages in WARC files under the shared folder and list the records read back."""
    folder = f"{shared_dir(spark)}/warc/{uuid4().hex}"
    paths = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(paths, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many words it shares with benchmark items in passages of ten words, and with which items."""
    index = build_index(read_table(spark, tables_dir, "documents"), f"{shared_dir(spark)}/phrase-index/{uuid4().hex}")
    found = find_copied_passages(index, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["last"] - hit["first"])
    return found.select(
        F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint, that of an edited copy, and how alike the copy and the next document are."""
    return compare_with_edited(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its set of four-word shingles and the group of near duplicates it belongs to."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that learns from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_on_labels(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a classifier that learns from the votes of simple rules, and whether to keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.score_quality(docs, quality.fit(docs)).select(
        "doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("keep"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the longer documents, those whose words are most like the benchmark's, and rank them."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its length in bytes and in tokens of the lower-case word vocabulary, and whether a context of 2,048 tokens is too short for it."""
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_json).withColumn("over_limit", F.col("n_tokens") > 2048)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many runs of a repeated passage it has, the one with the most repeats, and digests of all runs and of the text without repeats."""
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    most = F.col("strongest")
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most["start"].alias("start"), most["length"].alias("length"), most["period"].alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), sha256_of("collapsed").alias("collapsed_sha256"))
