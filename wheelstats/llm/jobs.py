"""The operators applied to the corpus tables of a data folder.

Every job takes the session and the folder, reads whole tables and returns one
row per document, page or conversation. Long results (token ids, decoded or
formatted text) are given as digests, which downstream checks compare.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelstats.llm import (
    align,
    bpe,
    chat,
    decontaminate,
    html,
    quality,
    ranked_search,
    rules,
    simhash,
    token_counts,
    toxicity,
    training_order,
    url_filters,
)
from wheelstats.llm.batches import tokenizer_path
from wheelstats.llm.linear import in_fold
from wheelstats.session import new_run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table. Python workers on this machine get to import the package from where it lies."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token ids of the lower-case word vocabulary, and decoded again."""
    path = tokenizer_path("word_bpe_49k.json")
    ids = table(spark, data_dir, "documents").select("doc_id", bpe.encode(spark, "text", path).alias("ids"))
    both = ids.select("doc_id", "ids", bpe.decode(spark, "ids", path).alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_document_tokens(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    counted = table(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.count_tokens(spark, "text", tokenizer_path("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), length=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies inside benchmark passages of 13 words, and of which items."""
    found = decontaminate.find_passages(spark, "text", table(spark, data_dir, "benchmark"), length=13)
    return table(spark, data_dir, "documents").select("doc_id", found.alias("found")).select(
        "doc_id",
        "found.n_words",
        decontaminate.hit_words(F.col("found")).alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        decontaminate.contaminated(F.col("found")).alias("contaminated"),
    )


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.Model:
    """A quality classifier from the labelled documents outside the held-out third."""
    marks = labels.filter(~in_fold("doc_id", 3, 1)).select("doc_id", F.col("quality").alias("label"))
    return quality.fit(documents, marks)


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A toxicity classifier from all documents and the labels outside the held-out fifth."""
    marks = labels.filter(~in_fold("doc_id", 5, 0)).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.fit(documents, marks)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, and whether its label was held out from training."""
    documents = table(spark, data_dir, "documents")
    model = quality_model(documents, table(spark, data_dir, "labels"))
    return documents.select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), model.score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was held out from training."""
    documents = table(spark, data_dir, "documents")
    model = toxicity_model(documents, table(spark, data_dir, "labels"))
    return documents.select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), model.score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = html.extract(table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure on every document, and their verdict."""
    documents = table(spark, data_dir, "documents")
    order = rules.ordered(documents)
    measured = rules.measures("text")
    columns = {name: F.col(name) for name in measured}
    return documents.select("doc_id", *[value.alias(name) for name, value in measured.items()]).select(
        "doc_id",
        *measured,
        rules.any_of(rules.BASE, columns).alias("base_failed"),
        rules.verdict(order, columns).alias("kept"),
    )


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Formatted conversations, read back: their turns and the text that training learns from."""
    formatted = chat.format_conversations(turns)
    back = formatted.select(
        "conv_id",
        "formatted",
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_learnt(F.col("formatted"), F.col("loss_spans")).alias("learnt"),
    )
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def write_training_order(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """All documents as shuffled token shards: each sequence's place, documents and digest as read back."""
    path = path or new_run_dir(spark, "training_order")
    documents = table(spark, data_dir, "documents")
    placed = training_order.write_shards(documents, tokenizer_path("byte_bpe_50k.json"), path, key=20)
    records = training_order.read_shards(spark, path).select("slot", F.sha2("tokens", 256).alias("tokens_sha256"))
    return placed.join(records, "slot")


def align_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies lie over one another in every document."""
    found = align.align(
        table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    )
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    found = ranked_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), top=20)
    return found.select("item_id", "rank", "doc_id", "score")


#: Which places a crawl leaves out or takes: host, start of the path, verdict.
URL_RULES = """
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)
"""


def judge_urls(spark: SparkSession, data_dir: str, rules: DataFrame | None = None) -> DataFrame:
    """Whether each page's address is blocked or allowed, and by which rule."""
    rules = rules or spark.sql(f"SELECT * FROM {URL_RULES}")
    return url_filters.judge(table(spark, data_dir, "pages").select("page_id", "url"), rules).select("page_id", "judged.*")
