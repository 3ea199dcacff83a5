"""Convert raw documents to packed training sequences in five stages of ``reelkin.llm`` operators.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last preserve their input columns, including any extra ones. Texts are never truncated, and an
empty input produces an empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm.cli import main
from reelkin.llm.corpus import read_corpus_table
from reelkin.llm.decontamination import drop_leaks
from reelkin.llm.jaccard_join import drop_near_duplicates
from reelkin.llm.language_id import fit_language_model, filter_identified
from reelkin.llm.packing import tokenize_into_pieces, pack_pieces
from reelkin.llm.queries import PACKED_END_ID
from reelkin.llm.secret_scan import fit_secret_model, label_samples, redact_secrets
from reelkin.llm.tokens import read_tokenizer
from reelkin.session import materialize_as_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous.

    This includes null and empty texts. Rows with a null ``lang`` are excluded from training but
    are still classified. If no row has a ``lang``, no document is considered ambiguous. Duplicate
    rows are either all kept or all dropped.
    """
    return filter_identified(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Identical rows are kept once. Rows with a null id and texts without words are not clustered.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Matching uses only the text, so null and duplicate ids are safe. Null and empty texts are kept.
    """
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and recompute ``n_chars``.

    All rows are kept, including duplicates. A null text stays null and has a null ``n_chars``.
    """
    redacted_df = redact_secrets(docs, fit_secret_model(label_samples(docs)))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece's token ids, checksum and position in a packed sequence.

    All rows are packed, including duplicates. A null or empty text yields only the end token id.
    """
    pieces_df = tokenize_into_pieces(docs, read_tokenizer(), PACKED_END_ID)
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to the shared folder as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs=[run])
