"""Ready-made runs of the corpus operators over the tables in one folder.

Each takes (spark, data_dir), where ``data_dir`` holds ``documents.parquet`` and
``embeddings.parquet``, and returns a DataFrame with one small row per document,
piece or hit; the operators themselves return texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.llm import (
    alignment,
    contamination,
    decision_lists,
    language,
    lines,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    storage,
    token_files,
    vector_search,
)

VOCABULARY = "word_bpe_49k.json"
END_ID = 2


def tokenizer_path(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and report each document as read back from them."""
    folder = storage.new_folder(spark, "token-files")
    token_files.write_token_files(_documents(spark, data_dir), folder, tokenizer_path(), END_ID)
    return token_files.read_documents(spark, folder)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 4096 tokens and report every piece's place."""
    pieces = packing.pack_documents(_documents(spark, data_dir), tokenizer_path(), END_ID)
    return pieces.select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def ruled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and judge it by fixed limits, then by rules learned from the labels."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # Texts are measured once; only their counts meet the labels.
    measured = decision_lists.document_statistics(_documents(spark, data_dir)).withColumn("base_failed", failed)
    measured = storage.stored(measured, "document-counts")
    rules = decision_lists.fit_decision_list(measured.where("not base_failed"), labels)
    return measured.withColumn("kept", ~F.col("base_failed") & decision_lists.verdict(rules))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's personal data and list every span as kind:start:end."""
    found = personal_data.find_personal_data(_documents(spark, data_dir))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s.kind.isin(personal_data.BASE_KINDS))
    return found.select(
        "doc_id",
        *(count(kind) for kind in personal_data.BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, components as floor(256 x)."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.when(finite, F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))))
    return vector_search.search(vectors.withColumn("vector", whole), F.col("vec_id") % 50 == 0, k=5)


def passage_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that occurred before it."""
    return lines.remove_repeated_passages(_documents(spark, data_dir))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of every document."""
    return mixing.mix_sources(_documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near duplicates that each document belongs to, and whether it represents it."""
    found = near_duplicates.near_duplicates(_documents(spark, data_dir))
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is never learned from."""
    docs = _documents(spark, data_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.fit_languages(docs.where(~held_out))
    return language.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled as good and not toxic."""
    marks = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return marks.where("quality = 1 and toxic = 0").select("doc_id")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the ids of a byte-level and a piece vocabulary match over every document."""
    return alignment.align_tokenizers(
        _documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    )


def documents_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the test items in ``benchmark.parquet``."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = contamination.find_items(_documents(spark, data_dir).select("doc_id", "text"), items)
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
