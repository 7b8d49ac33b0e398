"""Predefined corpus jobs, each taking a SparkSession and a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and
``pages`` (page_id, url, html). Every job returns one row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    sha2,
    size,
    transform,
)

from tillpoints.llm import (
    exact_dedup,
    extraction,
    infilling,
    language,
    minhash,
    mixing,
    pieces,
    pii,
    quality,
    sharding,
    simhash,
    warc,
)
from tillpoints.llm.identifiers import PII_KINDS
from tillpoints.llm.rows import read_table
from tillpoints.session import new_temp_path

SHARDS = 64


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def _count_spans(kind: str, spans: Column) -> Column:
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report PII per document: seed counts, a digest of the seed spans and a list of all spans."""
    detections = pii.find_personal_data(read_table(spark, sf_dir, "documents"))
    seeds = F.filter("spans", lambda span: span.is_seed)
    return detections.select(
        "doc_id",
        *(_count_spans(kind, seeds).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(_format_spans(seeds), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
        (size("spans") - size(seeds)).cast("long").alias("n_discovered"),
    )


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages as WARC to the shared temp directory, read them back and return their index."""
    archive_dir = new_temp_path(spark, "archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    return warc.build_page_index(warc.read_archives(spark, archive_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quality metrics and flags, using documents labelled good as the trusted set."""
    docs = read_table(spark, sf_dir, "documents")
    return quality.assess_quality(
        docs, quality.fit_to_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the article text of each page and add its character count."""
    texts = extraction.extract_text(read_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's languages, holding out a third of the labels to measure accuracy."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    mixture = transform(
        "mixture", lambda part: format_string("%s:%.3f", part.lang, part.share)
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        array_join(mixture, ",").alias("mixture"),
    )


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether decoding reproduces the text."""
    return pieces.encode(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the per-document sampling plan for a corpus-sized mix with the default config."""
    return mixing.plan_mix(read_table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write documents to `SHARDS` shards in the shared temp directory and return their locations."""
    docs = read_table(spark, sf_dir, "documents")
    shards = sharding.make_shard_names(SHARDS)
    sharded_docs = sharding.write_shards(docs, new_temp_path(spark, "shards"), shards)
    return sharded_docs.select("doc_id", "shard", "slot")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group."""
    return simhash.near_copy_groups(read_table(spark, sf_dir, "documents"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains it."""
    return exact_dedup.copy_groups(read_table(spark, sf_dir, "documents"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams, using MinHash."""
    docs = read_table(spark, sf_dir, "documents")
    return minhash.find_similar_groups(docs, minhash.MinHashConfig(shingle_words=2))


def infilling_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle (FIM) split and round-trip digests."""
    return infilling.compute_digests(read_table(spark, sf_dir, "documents"))
