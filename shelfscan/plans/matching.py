"""Cluster listing titles from both shops (and the exports) that name the same phone.

Titles are linked when the model parts of their titles are alike: the same but for case,
spacing, punctuation and '+' for 'plus', or one letter apart in a longer word.  Numbers and
network types ('5G') must agree.  Each title gets keys that alike titles share.  Clusters are the connected components of that title-key
graph, found by label propagation: every title starts with its smallest key as
its label, each round a key takes the smallest label among its titles and each
title the smallest label among its keys, until no label changes.  Each round is one
aggregate and one join, never a pairwise comparison; lineage is cut with
``checkpoint()`` every few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan import workspace
from shelfscan.plans import harvest as H
from shelfscan.sources.tables import read_export, read_search_pages, read_selectors

CHECKPOINT_EVERY = 3
#: Words may differ by one letter if the longer one has this many.
SLIP_LETTERS = 5


def model_core(title="title"):
    """Lower-cased title text before the first '(' or '|' (or ' - '), spaces collapsed."""
    head = F.regexp_extract(F.lower(F.col(title)), r"^(.*?)(?:\(|\||\s-\s|$)", 1)
    return F.trim(F.regexp_replace(head, r"[\s\p{Z}]+", " "))


def _joined(words):
    """Words run together; a space stays between two digits, so that numbers don't merge."""
    return F.regexp_replace(F.array_join(words, " "), r"(?<![0-9]) | (?![0-9])", "")


def _slips(words):
    """The joined words with one letter of a longer word left open: spellings that share one differ by one letter there.

    Words with digits name the model or the network ("M24", "5G"), and short ones variants, so those stay exact.
    """
    def of_word(word, i):
        before, after = _joined(F.slice(words, F.lit(1), i)), _joined(F.slice(words, i + 2, F.size(words)))
        missing = F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda p: F.concat(
            before, F.substring(word, F.lit(1), p - 1), F.lit("?"), F.substring(word, p, F.length(word)), after))
        wrong = F.transform(F.sequence(F.lit(1), F.length(word)), lambda p: F.concat(
            before, F.substring(word, F.lit(1), p - 1), F.lit("?"), F.substring(word, p + 1, F.length(word)), after))
        letters = F.when(word.rlike(r"^\p{L}+\z"), F.length(word)).otherwise(0)
        return F.when(letters >= SLIP_LETTERS, F.concat(missing, wrong)).when(letters == SLIP_LETTERS - 1, missing).otherwise(
            F.array().cast("array<string>"))
    return F.flatten(F.transform(words, of_word))


def title_keys(titles: DataFrame) -> DataFrame:
    """(title, key) for every linking key of each title: its joined spelling, and the one-letter slips it shares with another spelling."""
    words = F.filter(F.split(F.regexp_replace(model_core(), r"\+", " plus "), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    forms = titles.select("title", words.alias("words")).withColumn("spelling", _joined(F.col("words"))).filter(F.length("spelling") > 0)
    slips = forms.select("spelling", "words").distinct().select("spelling", F.explode(_slips(F.col("words"))).alias("key"))
    # A key's spellings differ in one letter, so they are no more than there are letters.
    shared = slips.groupBy("key").agg(F.collect_set("spelling").alias("spellings")).filter(F.size("spellings") > 1)
    links = shared.select("key", F.explode("spellings").alias("spelling"))
    return forms.select("title", F.col("spelling").alias("key")).unionByName(forms.join(links, "spelling").select("title", "key"))


def connected_titles(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(title, label): the smallest key reachable from the title through shared keys.

    Labels start at each title's own smallest key, which already unites titles
    whose normalisations meet, so few rounds are needed.
    """
    workspace.shared_dir(spark)
    labels = edges.groupBy("title").agg(F.min("key").alias("label"))
    rounds, previous = 0, None
    while True:
        key_labels = edges.join(labels, "title").groupBy("key").agg(F.min("label").alias("key_label"))
        proposed = edges.join(key_labels, "key").groupBy("title").agg(F.min("key_label").alias("new_label"))
        updated = labels.join(proposed, "title", "left").select(
            "title", "label", F.least("label", F.coalesce("new_label", "label")).alias("new_label")
        )
        rounds += 1
        if rounds % CHECKPOINT_EVERY == 0:
            updated = updated.checkpoint()
        else:
            updated = updated.persist()
        changed = updated.filter(F.col("label") != F.col("new_label")).limit(1).count()
        if previous is not None:
            previous.unpersist()
        previous = updated
        labels = updated.select("title", F.col("new_label").alias("label"))
        if changed == 0:
            return labels


def titles_with_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct titles with the sources ('a', 'b', 'export') they appear in and their row counts."""
    harvested = H.harvest_rows(read_search_pages(spark, tables_dir), read_selectors(spark, tables_dir)) \
        .select(F.col("name").alias("title"), F.col("layout").alias("source"))
    exported = read_export(spark, tables_dir).select(
        F.col("mobile_name").alias("title"), F.lit("export").alias("source"))
    return harvested.unionByName(exported).filter(F.col("title").isNotNull()).groupBy("title").agg(
        F.sort_array(F.collect_set("source")).alias("sources"), F.count(F.lit(1)).alias("n_rows")
    )


def match_models_across_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct title with its cluster (named by the cluster's smallest trimmed title)."""
    workspace.shared_dir(spark)
    # Both are read in every propagation round: materialise them once.
    titles = titles_with_sources(spark, tables_dir).checkpoint()
    labels = connected_titles(spark, title_keys(titles).checkpoint())
    clusters = labels.groupBy("label").agg(
        F.min(F.trim("title")).alias("cluster"), F.count(F.lit(1)).alias("cluster_titles")
    )
    return (
        titles.join(labels, "title", "left")
        .join(clusters, "label", "left")
        .select(
            F.coalesce("cluster", F.trim("title")).alias("cluster"),
            "title",
            "sources",
            F.col("n_rows").cast("bigint"),
            F.coalesce("cluster_titles", F.lit(1)).cast("bigint").alias("cluster_titles"),
        )
    )
