"""The corpus operators applied to the tables of a folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm.decontamination import find_items
from lakemill.llm.language_model import score_texts
from lakemill.llm.mixing import mix_sources
from lakemill.llm.near_copies import near_copies
from lakemill.llm.packing import pack_documents
from lakemill.llm.personal_data import find_personal_data
from lakemill.llm.quality_trees import score_quality
from lakemill.llm.quality_votes import judge_quality
from lakemill.llm.ranked_search import rank_documents
from lakemill.llm.url_rules import judge_urls
from lakemill.sources.tables import table


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return near_copies(table(spark, data_dir, "documents"), width=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mix = mix_sources(table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the voted quality verdict of every document."""
    return judge_quality(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and the site rule that says so."""
    return judge_urls(table(spark, data_dir, "pages"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return find_personal_data(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learnt quality score for every document."""
    return score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark items, and where."""
    return find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is under models of the whole corpus."""
    return score_texts(table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens, with a checksum of its ids.

    The tokenizer is ``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR
    names.  It drops white space, so each word is encoded once.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(table(spark, data_dir, "documents"), path, by_word=True)
    size = (F.octet_length("ids") / 4).cast("bigint")
    return pieces.select("doc_id", "start", size.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
