"""From raw documents to packed training sequences.

Toxic documents go first, then all but one of each group of near duplicates, then
passages that still repeat across documents, then documents that hold benchmark
items. What remains is packed into sequences. Each stage's result is written before
the next one starts, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import decontamination, packing, simhash_dedup, suffix_dedup, toxicity
from emporium.llm.ordering import settled, small
from emporium.llm.queries import TOXIC_FROM, corpus_table, tokenizer_file, toxicity_model
from emporium.session import new_location


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among the rejected ones; those without a doc_id stay."""
    return documents.join(small(settled(rejected.select("doc_id").distinct())), "doc_id", "left_anti").select(*documents.columns)


def drop_toxic(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Rejects documents that the classifier, trained on the corpus's labels, calls toxic."""
    scored = toxicity.score_toxicity(documents, toxicity_model(spark, root, documents), into="_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near duplicates."""
    return without(documents, simhash_dedup.near_duplicates(documents, words=3).where("doc_id <> component_id"))


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Leaves passages of 200 bytes and more only where they occur first; documents keep the rest of their text."""
    cut = suffix_dedup.cut_texts(documents, length=200, keep_first=True)
    return cut.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)).select(*documents.columns)


def drop_contaminated(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Rejects documents that hold a benchmark item, also one with replaced words."""
    return without(documents, decontamination.find_benchmark_passages(documents, corpus_table(spark, root, "benchmark")))


def pack(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Packs the remaining documents into sequences of 2048 tokens."""
    return packing.pack_documents(documents, tokenizer_file("byte_bpe_50k.json"), capacity=2048, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the landed documents."""
    documents = corpus_table(spark, root, "documents")
    folder = new_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, documents, root).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
