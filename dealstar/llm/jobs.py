"""Corpus jobs over stored tables: each takes a session and the tables folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealstar.llm import (
    alignment, centroids, contamination, licenses, near_duplicates, neighbours, packing, pieces, quality, repeats, sharding, toxicity, urls)
from dealstar.llm.store import ROW, numbered, read_corpus, saved

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _tokenizer(name: str) -> str:
    """The vocabulary file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's tokens packed into sequences of at most 1024, one row per piece with a checksum of its ids.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names, unless given.
    """
    tokenizer_file = tokenizer_file or _tokenizer("byte_bpe_50k.json")
    packed = packing.pack_documents(read_corpus(spark, tables_dir, "documents"), tokenizer_file)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 contiguous shards of near-equal byte size."""
    placed = sharding.byte_balanced_shards(read_corpus(spark, tables_dir, "documents"), shards=24, overhead=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page's address."""
    return urls.judge_urls(read_corpus(spark, tables_dir, "pages"), URL_RULES)


def _fold(id_col: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by a checksum of its id's decimal text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def rank_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out to measure the scores."""
    labels = read_corpus(spark, tables_dir, "labels")
    scored = quality.score_quality(read_corpus(spark, tables_dir, "documents"),
                                   labels.where(_fold("doc_id", 4) != 2), cut=0.7)
    return scored.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def rate_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure the scores."""
    labels = read_corpus(spark, tables_dir, "labels")
    scored = toxicity.score_toxicity(read_corpus(spark, tables_dir, "documents"),
                                     labels.where(_fold("doc_id", 5) != 0))
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of its five-word shingles they hold."""
    return contamination.find_contained(read_corpus(spark, tables_dir, "documents"),
                                        read_corpus(spark, tables_dir, "benchmark"), share=0.8, width=5)


LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document states, by fixed phrases and by signature rules."""
    found = licenses.scan_licenses(read_corpus(spark, tables_dir, "documents"), LICENSE_PHRASES)
    stated = F.transform("statements", lambda s: s.label)
    strengths = F.concat(F.transform("phrase_labels", lambda _: F.lit(0.95)), F.transform("statements", lambda s: s.strength))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrase_labels", stated)), ",").alias("labels"),
        F.coalesce(F.array_max(strengths), F.lit(0.0)).alias("score"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles, directly or through others."""
    found = near_duplicates.group_near_duplicates(read_corpus(spark, tables_dir, "documents"), percent=85, width=3)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def find_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every fiftieth vector."""
    return neighbours.nearest_neighbours(read_corpus(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur more than once."""
    docs = numbered(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"), "repeat-rows")
    kept = repeats.remove_spans(docs, repeats.find_repeats(docs, ROW), id_col=ROW)
    return kept.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encode_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids and the text they decode to, as digests.

    The model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names, unless given.
    """
    model_file = model_file or _tokenizer("piece_bpe_32k.model")
    encoded = pieces.encode_texts(read_corpus(spark, tables_dir, "documents"), model_file)
    return pieces.decode_ids(encoded, model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut each document, and which of their tokens go together.

    The vocabularies are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    aligned = alignment.align_texts(read_corpus(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"),
                                    _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return alignment.rate_links(aligned.select("doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), digest,
                                               "n_overlaps", "links")) \
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings in eight clusters, with how tight each cluster and the whole clustering are."""
    assigned, centres = centroids.cluster_vectors(read_corpus(spark, tables_dir, "embeddings"))
    assigned = saved(assigned, "vector-clusters")
    written = spark.createDataFrame([(i, ",".join(map(str, c.tolist()))) for i, c in enumerate(centres)], "cluster int, centre string")
    spread = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(written, "cluster")
    whole = spread.agg(F.sum("cluster_inertia").alias("inertia"))
    facts = spread.crossJoin(whole).select("cluster", "cluster_inertia", "inertia", F.sha2("centre", 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(facts), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
