"""Cleans a text corpus for language-model training, stage by stage.

Each stage takes the documents its predecessor kept, works on all of them and
is stored before the next one starts, so a lost executor never repeats more
than one stage. All but the last keep the columns of ``documents``.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_TABLE
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelstats.llm import bpe, decontaminate, jobs, simhash
from wheelstats.llm.batches import tokenizer_path
from wheelstats.session import new_run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier rejects."""
    model = jobs.quality_model(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= 0.5)


def drop_toxic_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the toxicity classifier takes for toxic."""
    model = jobs.toxicity_model(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") < 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document of the smallest id from each group of near duplicates."""
    return simhash.first_of_each(docs, length=3, distance=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents of which benchmark passages cover a twentieth or more."""
    found = decontaminate.find_passages(spark, "text", jobs.table(spark, sf_dir, "benchmark"), length=13)
    marked = docs.withColumn("_found", found)
    return marked.filter(~decontaminate.contaminated(F.col("_found"))).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and the text they decode to."""
    path = tokenizer_path("word_bpe_49k.json")
    ids = docs.select("doc_id", "lang", "source", bpe.encode(spark, "text", path).alias("token_ids"))
    return ids.withColumn("decoded", bpe.decode(spark, "token_ids", path))


STAGES = [
    ("quality classifier", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages on the ``documents`` of a data folder, each stage stored as Parquet."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_run_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
