"""From raw documents to token ids: keep good text, drop near-copies, hide secrets,
mix the sources and encode.

Each stage takes the session, the documents that the previous stage kept and the
folder of the stored tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import mixing, quality, secrets, sentencepieces, simhash
from paddock.session import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model accepts; the model learns from the stored labels."""
    model = quality.fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _only(docs, quality.quality_scores(docs, model).where(F.col("score") >= quality.KEEP))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    found = simhash.near_duplicates(docs)
    return _only(docs, found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    return secrets.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it, so that sources meet their target weights."""
    taken = mixing.mix_documents(docs).where("copies > 0").groupBy(F.col("doc_id").alias("mixed_id"))
    taken = taken.agg(F.explode(F.sequence(F.lit(1), F.max("copies"))).alias("copy_number"))
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["mixed_id"])).select([docs[c] for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two distinct segmentations of every document as token ids."""
    return sentencepieces.encode_samples(docs, sentencepieces.default_model())


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``kept``."""
    kept = kept.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


STAGES = [
    ("quality classifier", keep_good_text),
    ("SimHash near-dedup", drop_near_copies),
    ("secret scan", hide_secrets),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents, each written as Parquet before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
