"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage works on all documents that the one before kept.  Its result is written to
the cluster's shared folder and read again by the next stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm import quality
from shelfscan.llm.bpe import encode_texts
from shelfscan.llm.jaccard import near_duplicate_groups
from shelfscan.llm.jobs import ranks_content, read_table, sha256_of
from shelfscan.llm.lines import remove_repeated_lines
from shelfscan.llm.phrases import build_index, find_copied_passages
from shelfscan.llm.steps import saved
from shelfscan.workspace import shared_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; empty ones go."""
    scored = quality.score_quality(docs, quality.fit(docs), score_column="_quality")
    return scored.where("_quality >= 0.5").drop("_quality")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the line sequences that occurred before; those with nothing left go.

    Every row keeps its own text and columns, also without an id or with one that repeats.
    """
    kept = remove_repeated_lines(docs, carried=docs.columns).where("trim(kept) <> ''")
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return kept.select(*(changed.get(c, F.col("carried")[c]).alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates (four fifths of their five-word shingles in common) the document with the smallest id.

    Rows without an id are in no group and stay.  Rows with the same id stay or go together.
    """
    copies = near_duplicate_groups(docs, shingle=5, percent=80).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item.

    Each row is judged by its own text, also without an id or with one that repeats: rows get a number first.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()))
    index = build_index(rows, f"{shared_dir(spark)}/phrase-index/{uuid4().hex}", id_column="_row")
    found = find_copied_passages(index, read_table(spark, sf_dir, "benchmark")).where("size(hits) > 0")
    return rows.join(found.select(F.col("id").alias("_row")), "_row", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of each text, and a digest of the text that they decode to."""
    encoded = encode_texts(docs, ranks_content(), round_trip=True)
    return encoded.select("doc_id", "n_tokens", F.col("tokens").alias("token_ids"), sha256_of("decoded").alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
