"""Jobs over the corpus tables: each takes a session and the folder of the tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookout.llm import (
    clustering,
    grammar_store,
    language_model,
    license_scan,
    main_text,
    mixing,
    packing,
    phrases,
    simhash,
    toxicity,
    vector_dedup,
    vector_search,
    web_archive,
)
from lookout.llm.tables import corpus_table
from lookout.llm.tokens import tokenizer_file


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix with source weights 5, 2 and 1 takes each document, at the size of the whole corpus."""
    return mixing.mix_sources(corpus_table(spark, folder, "documents"))


def token_id_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents in grammar-compressed files, described from those files."""
    documents = corpus_table(spark, folder, "documents")
    return grammar_store.stored_token_ids(documents, tokenizer_file("word_bpe_49k.json"))


def web_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """All pages as WARC records in a content-addressed archive, described from what is read back."""
    return web_archive.archived_pages(corpus_table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 token ids."""
    return packing.pack_documents(corpus_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash: shingles of three words, at most three differing bits."""
    return simhash.near_duplicates(corpus_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    embeddings = corpus_table(spark, folder, "embeddings")
    return vector_search.nearest(embeddings, F.col("vec_id") % 20 == 0, k=20)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their label."""
    return vector_dedup.near_duplicate_vectors(corpus_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels outside the held-out fold."""
    return toxicity.toxicity_scores(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence wording in the documents, with its coverage and place."""
    return license_scan.scan_licenses(corpus_table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(corpus_table(spark, folder, "pages"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters after five rounds of exact k-means."""
    return clustering.cluster_vectors(corpus_table(spark, folder, "embeddings"), k=40, rounds=5)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together, among those with 30 occurrences."""
    return phrases.collocations(corpus_table(spark, folder, "documents"), least=30, top=2000)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model learned outside the held-out fold."""
    documents = corpus_table(spark, folder, "documents")
    return language_model.language_scores(documents, tokenizer_file("byte_bpe_50k.json"))
