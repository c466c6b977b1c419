"""Corpus queries: each applies one operator of this package, with its
production parameters, to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm import (
    decontamination,
    infilling,
    personal_data,
    pieces,
    repeated_passages,
    sharding,
    token_counts,
    token_files,
    toxicity,
    url_filter,
    vector_search,
    whitening,
)
from panelforge.sources.storage import fresh_folder
from panelforge.sources.tables import read_table

TOXIC_FROM = 0.7
TOKEN_LIMIT = 2048
END_OF_DOCUMENT = 2
NEIGHBOURS = 10
SEGMENTATIONS = 3
SHARDS = 16
COMPONENTS = 8
# Added to the whole numbers that vector entries become, so that none is negative.
VECTOR_OFFSET = 100_000
# (verdict, host, path prefix)
URL_ENTRIES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id"):
    """One document in three is kept from training, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """Classifier fitted on the labelled documents that are not held out. The
    sample is chosen among ids, so only its texts are moved."""
    labels = labels.where(F.col("toxic").isNotNull() & ~held_out())
    ids = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.TRAINING_ROWS)
    return toxicity.train(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; those from 0.7 on count as toxic."""
    docs = read_table(spark, tables_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page, by its URL alone."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_ENTRIES).select("page_id", "host", "path", "rule", "verdict")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the context length."""
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, where the spans lie, and
    the score of each."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    listed = personal_data.written_spans
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), F.col("spans.score").alias("scores"))


def embedding_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches, by inner product, of every hundredth vector among
    all vectors."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.largest_products(vectors, F.col("vec_id") % 100 == 0, NEIGHBOURS)


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best segmentations of every document with their piece ids and
    scores, how many pieces the best one has, and whether each of them spells the
    text again; the ids that the model's own library gives, and whether the best
    segmentation is the same."""
    docs = read_table(spark, tables_dir, "documents")
    found = pieces.check_segmentations(docs, tokenizer_path("piece_bpe_32k.model"), SEGMENTATIONS)
    n_pieces = F.size(F.col("segmentations")[0]["ids"]).cast("long")
    return found.select("doc_id", n_pieces.alias("n_pieces"), F.col("segmentations.score").alias("scores"), "exact", "segmentations", "ids", (F.col("segmentations")[0]["ids"] == F.col("ids")).alias("as_library"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to compressed token files, read these, and report
    where each document lies and the checksum of its ids."""
    folder = fresh_folder(spark, "token-files")
    docs = read_table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT, folder)
    return token_files.read_token_files(spark, folder, token_files.checksums, "ids_crc32 bigint")


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What of every document an earlier one holds already, and a checksum of
    the rest."""
    cut = repeated_passages.without_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: where its lines are cut,
    and checksums of the example and of the text restored from it."""
    made = infilling.fill_in_middle(read_table(spark, tables_dir, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(infilling.restore(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and place of every document, with its size and checksum. Shards
    differ by one document at most and share the corpus's mixture of sources."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.assign_shards(docs, SHARDS)
    return placed.select("row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight strongest whitened components of every vector."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"), COMPONENTS, offset=VECTOR_OFFSET)
