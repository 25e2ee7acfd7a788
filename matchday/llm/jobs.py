"""The operators applied to a folder of raw tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import (embeddings, language, licenses, mixing, packing, phrases, quality, simhash, token_files,
                          toxicity, url_rules, warc, whitening)
from matchday.llm.tokens import tokenizer_path
from matchday.scratch import scratch_folder

WORD_TOKENIZER, BYTE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"
#: host, start of the path, action
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
TOXIC_FROM = 0.7


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(parts: int) -> F.Column:
    """Which of ``parts`` folds a document belongs to, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack(table(spark, root, "documents"), tokenizer_path(WORD_TOKENIZER))


def tokenised_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as binary token files, and their checksums read back from these."""
    folder = scratch_folder(spark, "tokens")
    token_files.write_token_files(table(spark, root, "documents"), folder, tokenizer_path(BYTE_TOKENIZER))
    return token_files.token_checksums(spark, folder)


def toxicity_model(spark: SparkSession, root: str, docs: DataFrame) -> toxicity.Model:
    """A model from the labelled documents of two of three folds."""
    return toxicity.fit(docs.where(fold(3) != 1), table(spark, root, "labels"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is; one fold is held out for measuring accuracy."""
    docs = table(spark, root, "documents")
    scored = toxicity.score_texts(docs, toxicity_model(spark, root, docs))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings at a cosine of 0.95."""
    return embeddings.near_duplicates(table(spark, root, "embeddings"), 0.95)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document a mix of 150% of the corpus takes, with sources weighing 3, 1, 2 in turn."""
    return mixing.mix(table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most two bits."""
    return simhash.near_duplicates(table(spark, root, "documents"), words=3, distance=2)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document; one fold of five is held out for measuring accuracy."""
    docs = table(spark, root, "documents")
    ranked = language.profiles(docs.where(fold(5) != 0).select("doc_id", "text", "lang"))
    return language.identify(docs, ranked).select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as web archives and read back."""
    folder = scratch_folder(spark, "archives")
    warc.write_archives(table(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for each document."""
    return quality.judge(table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which rule allows or blocks each page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_rules.judge(table(spark, root, "pages"), rules)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Which licences each document mentions."""
    return licenses.summary(licenses.scan(table(spark, root, "documents")))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The four leading whitened components of each embedding."""
    return whitening.whiten(table(spark, root, "embeddings"), 4)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of each language."""
    return phrases.collocations(table(spark, root, "documents"))
