"""From raw documents to a training mix, in five stages.

Every stage gets the documents that the one before it kept and returns what it
keeps. `run` writes each result as a Parquet table in the session's shared
checkpoint folder before the next stage reads it, so a lost executor never
costs more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.contamination import without_passages
from touchline.llm.mixture import cycling_weights, mix_sources, mixed_text, words_taken
from touchline.llm.near_duplicates import keep_one_each
from touchline.llm.quality import good_documents
from touchline.llm.secrets import character_model, labelled_samples, without_secrets
from touchline.llm.tables import stored


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the labels' example shows to be poor or abusive."""
    return good_documents(docs, _table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return keep_one_each(docs, words=5, least=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat a passage of the benchmark."""
    return without_passages(docs, _table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with the secrets in its text replaced by a mark."""
    return without_secrets(docs, character_model(labelled_samples(docs)))


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources by weight.

    The text of a document becomes the pieces that the mix takes, repeats
    included; documents of which it takes nothing are left out. `size` and
    `taken` count the words of the whole text and those taken; they replace
    columns of these names.
    """
    mix = F.col("_pieces")
    mixed = mix_sources(docs, cycling_weights(docs), name="_pieces")
    taken = mixed.withColumns({"size": mix["size"], "taken": words_taken(mix)}).where("taken > 0")
    text = taken.withColumn("text", mixed_text(F.col("text"), mix)).drop("_pieces")
    return text.withColumn("n_chars", F.length("text").cast("bigint"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("mixture", mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of all documents in a folder of tables."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
