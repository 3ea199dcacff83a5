"""Queries that run each operator with default settings on a directory's ``documents`` table."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm import secret_scan, toxicity
from reelkin.llm.corpus import read_corpus_table
from reelkin.llm.decontamination import find_leaks
from reelkin.llm.jaccard_join import jaccard_join
from reelkin.llm.language_id import fit_language_model, identify_language
from reelkin.llm.packing import tokenize_into_pieces, pack_pieces
from reelkin.llm.quality_classifier import fit_quality_model, score_quality
from reelkin.llm.quality_rules import apply_quality_rules, fit_language_profiles
from reelkin.llm.suffix_dedup import remove_repeated_passages
from reelkin.llm.token_files import read_token_files, write_token_files
from reelkin.llm.tokens import read_tokenizer
from reelkin.session import materialize_as_table, ensure_parallelism, work_folder

PACKED_END_ID = 0
STORED_END_ID = 2
QUALITY_THRESHOLD = 0.7


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence."""
    return remove_repeated_passages(_read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(1, of=3))
    model = fit_language_model(docs.filter("not held_out"))
    columns = "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    return identify_language(docs, model).select(*columns)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, splitting only those that exceed that length."""
    pieces = tokenize_into_pieces(
        _read_documents(spark, data_dir), read_tokenizer(), PACKED_END_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's length, repetition and distance from its language profile."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return apply_quality_rules(docs, fit_language_profiles(docs)).drop("text", "lang")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest for the known formats."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = secret_scan.fit_secret_model(secret_scan.label_samples(docs))
    known_kinds = secret_scan.KINDS[:-1]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token IDs to ORC, then read them back to report each document's offset and checksum."""
    path = work_folder(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir), path, read_tokenizer(), STORED_END_ID
    )
    checksum = F.arrow_udf(_checksums, "long")("ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 75% of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_quality(docs, fit_quality_model(docs, labels))
    return scored.select(
        "doc_id", held_out, "score", _predicted_label(QUALITY_THRESHOLD)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard_join(_read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List documents that contain a benchmark item, with the matched item and its position."""
    return find_leaks(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels.

    ``predicted`` uses a global threshold, and ``flagged`` uses a per-language threshold.
    """
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    scored = materialize_as_table(scored.select("doc_id", "lang", "score"))
    flagged = toxicity.flag_toxic(scored, toxicity.calibrate_thresholds(scored, labels))
    predicted = _predicted_label(toxicity.DEFAULT_THRESHOLD)
    return flagged.select(
        "doc_id", held_out, "score", predicted, "threshold", "flagged"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of == fold).alias("held_out")


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")


def _checksums(ids: pa.Array) -> pa.Array:
    checksums = (
        zlib.crc32(doc_tokens.values.to_numpy().astype("<u4")) for doc_tokens in ids
    )
    return pa.array(checksums, pa.int64())
