"""Jobs that apply the corpus operators to whole tables, each a function of (session, folder of input tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cropledger.llm.html_templates import extract_main_text
from cropledger.llm.language_id import predict_held_out
from cropledger.llm.line_dedup import line_report
from cropledger.llm.packing import pack_documents
from cropledger.llm.pair_encoding import summarize_encoding
from cropledger.llm.quality_classifier import classify_quality
from cropledger.llm.quality_rules import judge_quality, trusted_documents
from cropledger.llm.secrets import summarize_secrets
from cropledger.llm.simhash import near_duplicates
from cropledger.llm.spelling import spelling_variants
from cropledger.llm.tiling import contaminated
from cropledger.llm.url_rules import judge_urls, page_labels
from cropledger.llm.whitening import summarize_whitening


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, root, "documents"))


def score_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Statistics, likelihood ratio and verdict of every document."""
    docs = table(spark, root, "documents")
    return judge_quality(docs, trusted_documents(docs, table(spark, root, "labels")))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(table(spark, root, "pages"))


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, as counts and spans."""
    return summarize_secrets(table(spark, root, "documents"))


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every web page."""
    pages = table(spark, root, "pages")
    return judge_urls(pages, page_labels(pages, table(spark, root, "labels")))


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in the training sequences."""
    return pack_documents(table(spark, root, "documents"))


def find_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of the corpus."""
    return line_report(table(spark, root, "documents"))


def predict_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that are not held out."""
    return classify_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold test items, and how much of each item."""
    return contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from the ones that are not held out."""
    return predict_held_out(table(spark, root, "documents"))


def encode_corpus(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them.

    ``tokenizer_dir`` holds the vocabulary file and defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return summarize_encoding(table(spark, root, "documents"), os.path.join(folder, "word_bpe_49k.json"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Leading whitened components of every embedding."""
    return summarize_whitening(table(spark, root, "embeddings"))


def group_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Frequent words of the documents with the more frequent form that each is a variant of."""
    return spelling_variants(table(spark, root, "documents"))
