"""The corpus operators applied to the stored tables, with one row per document or vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlint.llm.exact_dedup import exact_duplicates
from airlint.llm.language_id import identify_languages, learn_languages
from airlint.llm.mixing import mix_sources
from airlint.llm.near_dedup import near_duplicates
from airlint.llm.secrets import NAMED, as_text, find_secrets
from airlint.llm.sentencepiece_sampling import sample_segmentations
from airlint.llm.substring_dedup import remove_repeated_passages
from airlint.llm.suffix_dedup import remove_repeated_bytes
from airlint.llm.token_counts import count_tokens
from airlint.llm.unigram import default_model
from airlint.llm.vector_dedup import similar_vectors


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of each document how many words lie in 20-word passages seen earlier, and a digest of the rest."""
    return remove_repeated_passages(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of each document how many bytes lie in 50-byte strings of earlier documents, and a digest of the rest."""
    return remove_repeated_bytes(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in each document: counts and places by kind, how many look live, and who else holds each."""
    found = find_secrets(table(spark, data_dir, "documents"))
    named = F.filter("spans", lambda s: s["kind"].isin([p.kind for p in NAMED]))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(p.kind) for p in NAMED], F.sha2(as_text(named), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["use"] == "live")).cast("long").alias("n_live"),
        F.transform("spans", lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "use", "owners", "repositories")])).alias("held"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with source weights 5, 2, 1 takes of each document."""
    return mix_sources(table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document is in; the document with the largest id stays."""
    return exact_duplicates(table(spark, data_dir, "documents"), keep="largest")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs; the smallest id of each stays."""
    return near_duplicates(table(spark, data_dir, "documents"), width=2)


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with equal label and a cosine of 0.98 or more; the smallest id of each stays."""
    return similar_vectors(table(spark, data_dir, "embeddings"))


def token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The number of tokens of each document. The model defaults to the one in TOKENIZER_DIR."""
    return count_tokens(table(spark, data_dir, "documents"), model_file or default_model())


def sampled_segmentations(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Two distinct sampled segmentations of each document. The model defaults to the one in TOKENIZER_DIR."""
    return sample_segmentations(table(spark, data_dir, "documents"), model_file or default_model())


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept back to measure the quality scores."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document's text. A fifth of the documents, by a hash of the id, is held out from learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"))
    found = identify_languages(docs, learn_languages(docs.where("not held_out")))
    return found.select("doc_id", "held_out", F.col("language").alias("lang_pred"), "score")
