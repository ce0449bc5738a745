"""Jobs over the text tables of a folder; each returns the full result for its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import archives, credentials, jaccard, lines, packing, periodic, quality, scoring, search, segmentation, simhash
from strata.llm.tables import stored
from strata.sources.store import run_folder


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, by named patterns and randomness tests."""
    return credentials.secret_report(_read(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack(_read(spark, sf_dir, "documents"), rank_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality figures of every document and whether it is kept."""
    return quality.quality_report(_read(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(_read(spark, sf_dir, "documents"), shingle_words=4, max_distance=4)


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with only the first of all similar lines of the corpus."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return search.top_k(_read(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is under models of four fifths of the documents."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    return scoring.score_documents(_read(spark, sf_dir, "documents"), held_out)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives, read these back and report the payload that each record stands for."""
    path = run_folder(spark, "archives")
    archives.write_archives(_read(spark, sf_dir, "pages"), path)
    records = archives.reassemble(archives.read_archives(spark, path))
    page = F.split_part("record_id", F.lit(":"), F.lit(3))
    found = stored(records.select("record_id", F.when(page != "", page).cast("long").alias("page_id"), "record_type", "refers_to",
                                  F.length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
                                  "complete"), "records")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    full = found.where("record_type = 'response'")
    origin = full.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("first_page"), "payload_bytes", "payload_digest", "complete")
    revisits = found.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(origin, "refers_to", "left")
    return full.select(*columns, F.lit(None).cast("long").alias("refers_to"), "complete").union(
        revisits.select(*columns, F.col("first_page").alias("refers_to"), "complete"))


def document_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of every document, with their probabilities."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segmentation.sampled_segmentations(_read(spark, sf_dir, "documents"), model_file, k=2)


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the group that shares at least 85 % of its word shingles, directly or through others."""
    return jaccard.similar_documents(_read(spark, sf_dir, "documents"))


def run_report(docs: DataFrame) -> DataFrame:
    """The number of periodic runs of each text, its longest run, and digests of all runs and of the text without repeats."""
    found = periodic.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    rows = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("r"), F.sha2(rows, 256).alias("runs_sha256"),
                         F.sha2("collapsed", 256).alias("collapsed_sha256"))
    start, length, period = -F.col("r.col2"), F.col("r.length"), -F.col("r.col3")
    return found.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
