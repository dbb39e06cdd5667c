"""Clean a text corpus in five stages and encode what is kept.

Each stage takes the session, the documents the stage before it kept, and the folder of tables, and returns
documents with the same columns; the last adds their token ids and the text decoded from them. :func:`run` writes each stage's result as Parquet and
reads it again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colflow.llm.decontamination import find_benchmark_passages
from colflow.llm.line_dedup import drop_shared_lines, index_lines
from colflow.llm.pieces import encode_pieces
from colflow.llm.quality import classify_quality
from colflow.llm.similarity_join import join_similar
from colflow.plans.tables import read_table
from colflow.session import fresh_dir

#: Documents less likely than this to be of good quality are dropped.
LEAST_QUALITY = 0.3


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id isn't in ``dropped``; rows without an id stay."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scores = classify_quality(docs, read_table(spark, tables_dir, "labels"))
    return _without(docs, scores.where(F.col("score") < LEAST_QUALITY))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep long lines that many documents share in one of them; drop documents that this leaves without text."""
    kept = drop_shared_lines(docs, index_lines(docs)).where("n_dropped = 0 or trim(kept_text) != ''")
    changed = F.col("n_dropped") > 0
    new = {"text": F.when(changed, F.col("kept_text")).otherwise(F.col("text")), "n_chars": F.when(changed, F.length("kept_text")).otherwise(F.col("n_chars"))}
    return kept.withColumns(new).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _without(docs, join_similar(docs).where("class_id != doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return _without(docs, find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark")))


def encode_and_decode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text, and the text that they decode to."""
    return encode_pieces(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding and decoding", encode_and_decode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
