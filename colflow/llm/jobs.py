"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Every function takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colflow.llm.decontamination import find_benchmark_passages
from colflow.llm.language import learn_languages, predict_language, sample_labelled
from colflow.llm.line_dedup import drop_shared_lines, index_lines
from colflow.llm.mixing import mix_sources
from colflow.llm.pieces import encode_pieces
from colflow.llm.quality import classify_quality
from colflow.llm.shards import assign_shards
from colflow.llm.similarity_join import join_similar
from colflow.llm.token_files import read_token_files, write_token_files
from colflow.plans.tables import read_table
from colflow.session import fresh_dir


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is in the fifth of the corpus that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; returns digests of its ids and of the decoded text."""
    docs = encode_pieces(read_table(spark, tables_dir, "documents").select("doc_id", "text"), keep=["doc_id"])
    ids = F.concat_ws(",", F.col("piece_ids").cast("array<string>"))
    return docs.select(
        "doc_id", F.size("piece_ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share at least 0.8 of their five-word sequences."""
    return join_similar(read_table(spark, tables_dir, "documents"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the benchmark items that documents contain, also with up to a fifth of their words edited."""
    return find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 24 shards of nearly equal size."""
    shards = assign_shards(read_table(spark, tables_dir, "documents"), 24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens")


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read them back; returns each document's place and checksum."""
    folder = fresh_dir(spark, "tokens")
    write_token_files(read_table(spark, tables_dir, "documents"), folder, end_id=2)
    return read_token_files(spark, folder).drop("ids")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, learned from about 5,000 labelled ones of each language outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(sample_labelled(docs.where(~held_out())))
    return predict_language(docs.select("doc_id", "text"), model, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality, learned from four fifths of the labelled ones."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    scores = classify_quality(read_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop long lines that five documents or more share; returns line counts and a digest of what is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = drop_shared_lines(docs, index_lines(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents so that their sources weigh 5, 2 and 1 in turn; returns how many words of each are taken."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"), lambda sources: [(5, 2, 1)[i % 3] for i in range(len(sources))])
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))
