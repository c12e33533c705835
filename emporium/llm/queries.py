"""The operators applied to the landed corpus tables with production settings.

Each function takes a session and the folder of landed tables and returns one row per
document, piece, page or match, with checksums in place of long contents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import decontamination, html_text, license_scan, neighbours, packing, piece_ids, sharding, simhash_dedup, suffix_dedup, token_files, toxicity, vector_codes
from emporium.session import new_location
from emporium.sources.landed import read_landed

SHARDS = 16
TOXIC_FROM = 0.3


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table; the session's Python workers are told where this package lies."""
    package_home = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if package_home not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, package_home]))
    return read_landed(spark, root, name)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, equal texts together."""
    placed = sharding.assign_shards(corpus_table(spark, root, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text."""
    return html_text.extract_main_text(corpus_table(spark, root, "pages"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice in the documents."""
    return license_scan.scan_licenses(corpus_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(corpus_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), capacity=2048, end_id=0)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """All documents' token ids written to compressed files, and where each document's ids lie in them."""
    path = f"{new_location(spark, 'token-files')}/ids"
    token_files.write_token_files(corpus_table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.token_index(token_files.read_token_files(spark, path))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's sentencepiece ids and decoded text, as counts and checksums."""
    encoded = piece_ids.encode_pieces(corpus_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def vector_part_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's code of eight codebook entries, with its error and that of all vectors with its label."""
    vectors = corpus_table(spark, root, "embeddings")
    codebooks = vector_codes.fit_codebooks(vectors, parts=8, entries=16, rounds=6)
    coded = vector_codes.encode_vectors(vectors, codebooks, keep=["label"])
    return vector_codes.with_group_error(coded, "label", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks.sha256()).alias("codebooks_sha256")
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the 200-byte passages that occur again anywhere."""
    cut = suffix_dedup.remove_repeats(corpus_table(spark, root, "documents"), length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one."""
    return neighbours.nearest_neighbours(corpus_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat benchmark items, with the places."""
    return decontamination.find_benchmark_passages(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash fingerprints."""
    return simhash_dedup.near_duplicates(corpus_table(spark, root, "documents"), words=3)


def is_held_out(ident: Column) -> Column:
    """A fixed quarter of the documents whose labels are kept for measuring the classifier."""
    return F.crc32(ident.cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, root: str, documents: DataFrame, prior: float | None = None) -> toxicity.ToxicityModel:
    """A classifier trained on documents labelled toxic and a sample of all documents, without the held-out quarter.

    ``prior`` is the share of toxic documents. If not given it is taken from the labels,
    which is right where the labelled documents were picked at random and judged fully.
    """
    labels = corpus_table(spark, root, "labels").where(~is_held_out(F.col("doc_id")))
    if prior is None:
        prior = labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0]
    examples = toxicity.training_examples(documents.where(~is_held_out(F.col("doc_id"))), labels.where("toxic = 1"))
    return toxicity.fit_toxicity(examples, F.col("toxic"), F.col("unlabelled"), prior)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score and the decision drawn from it."""
    documents = corpus_table(spark, root, "documents")
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), toxicity_model(spark, root, documents))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
