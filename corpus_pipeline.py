"""From raw documents to tokens: filter, deduplicate, mix and encode a corpus.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is stored
as Parquet and read again as the documents of the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import exact_dedup, labelled, mixing, near_dedup, pieces, toxicity
from mercato.llm.tables import rows_with_ids
from mercato.session import materialize

TOXIC = 0.5
NEAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the nearest labelled examples mark as toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    examples = labelled.labelled_sample(docs, labels, "toxic", F.lit(True), toxicity.MAX_EXAMPLES)
    scored = toxicity.score_toxicity(docs, toxicity.fit(examples), "_toxicity")
    return scored.where(F.col("_toxicity.score") < TOXIC).select(*docs.columns)


def _without(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents that their groups (doc_id, kept) keep."""
    return rows_with_ids(docs, materialize(groups.where("not kept").select("doc_id"), "dropped"), among=False)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _without(docs, exact_dedup.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_dedup.near_duplicates(docs, NEAR_PERCENT))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's words by its weight."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each text's token ids, and whether they decode to the text."""
    return pieces.encode_checked(docs)


STAGES = [("toxicity", drop_toxic), ("exact dedup", drop_copies), ("near dedup", drop_near_copies),
          ("source mix", mix_sources), ("tokens", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
