"""Jobs of this package: ``(spark, folder of tables) -> DataFrame``, one for each operator."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.llm import mixing, quality, secrets
from casepanel.llm.byte_tokens import decode_tokens, encode_texts
from casepanel.llm.contamination import find_leaks
from casepanel.llm.divergence import source_divergence
from casepanel.llm.filters import FILTERS, audit_orders, judge_texts
from casepanel.llm.languages import identify_languages, learn_profiles
from casepanel.llm.licenses import label_licenses
from casepanel.llm.near_duplicates import near_duplicates
from casepanel.llm.passages import cut_repeated_passages
from casepanel.llm.tables import saved
from casepanel.llm.tokens import count_tokens

TOKEN_LIMIT = 4096


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts, whether it fails outright, and whether it is kept."""
    measured = saved(quality.measures(_documents(spark, root)), "measures")
    return quality.judge_quality(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("id"), "source", mixing.count_words(F.col("text")).alias("size"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets of all sources, which weigh 5, 2, 1, 5, ... in their order."""
    return saved(
        mixing.share_targets(mixing.cyclic_weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))), "targets"
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document, repeats counted."""
    sizes = saved(document_sizes(_documents(spark, root)), "sizes")
    mixed = mixing.mix_sources(sizes, source_targets(sizes))
    return mixed.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def _written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every document's credentials: counts and a digest by form, and all spans."""
    found = secrets.scan_secrets(_documents(spark, root))
    by_form = F.filter("spans", lambda s: s["kind"] != "key")
    return found.select(
        "doc_id", _number("assign"), _number("access"), _number("hex"),
        F.sha2(_written(by_form), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies by two-word shingles; the first of each is kept."""
    found = near_duplicates(_documents(spark, root), shingle=2)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every document's license phrases and notices."""
    return label_licenses(_documents(spark, root)).select(
        F.col("id").alias("doc_id"), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents that name theirs."""
    docs = _documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = learn_profiles(docs.where(~held_out))
    found = identify_languages(docs, profiles).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens, whether they are more than 4,096, how many characters fit, and a digest of
    the token counts of all its prefixes.

    ``tokenizers`` is the folder of the model file, by default what TOKENIZER_DIR names.
    """
    docs = _documents(spark, root)
    model = Path(tokenizers or os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
    counted = count_tokens(docs, model, TOKEN_LIMIT, keep_steps=True)
    return counted.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "fits",
        F.sha2("steps", 256).alias("steps_sha256"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document and benchmark item in it, with the number of word edits between them."""
    return find_leaks(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet")).withColumnRenamed("id", "doc_id")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document that repeats a passage of an earlier one, without that passage."""
    return cut_repeated_passages(_documents(spark, root)).withColumnRenamed("id", "doc_id")


def byte_token_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of their ids and of the text decoded from them.

    ``tokenizers`` is the folder of the file of ranks, by default what TOKENIZER_DIR names.
    """
    ranks = Path(tokenizers or os.environ["TOKENIZER_DIR"]) / "byte_bpe_multi_50k.tiktoken"
    decoded = decode_tokens(encode_texts(_documents(spark, root), ranks), ranks)
    return decoded.select(
        F.col("id").alias("doc_id"), (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"),
    )


def divergence_of_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language diverge from one another, and by which terms from the language."""
    return source_divergence(_documents(spark, root))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source in every order, with what they lose of the good and
    of the toxic documents."""
    labels = spark.read.parquet(f"{root}/labels.parquet").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return audit_orders(judge_texts(_documents(spark, root)).join(labels, "id", "left"), list(FILTERS), ["good", "toxic"])
