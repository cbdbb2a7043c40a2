"""Corpus preparation pipeline: filter toxic documents, deduplicate, clean, and pack into training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.

In every stage, texts are never truncated, rows with a null id are processed normally, and empty input produces
empty output. Extra columns do not affect the result, regardless of their names or null values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when
from pyspark.sql.types import NumericType

from patronage.llm import decontamination, jaccard, queries, secret_scan, toxicity
from patronage.llm.tables import read
from patronage.sources.outputs import OutputFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more, using a network trained on ``labels``.

    Null and empty texts are kept. Duplicate rows are kept or dropped together. With no labels, nothing is dropped.
    """
    scored = toxicity.score_toxicity(
        _wrap_rows(docs), queries.toxicity_model(docs, read(spark, sf_dir, "labels"))
    )
    return scored.filter(col("score") < queries.TOXICITY_THRESHOLD).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using a Jaccard threshold of 0.8 on 5-word shingles.

    Null ids sort last, and ties on id are broken by a hash of the text. Texts that are null or have no words match
    nothing and are kept, but rows with the same id and text are still deduplicated.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% ``benchmark`` overlap, and remove matches of 13 or more words from the rest.

    Null and empty texts pass through unchanged, and duplicate rows get the same result.
    """
    scanned = decontamination.find_contamination(
        _wrap_rows(docs), read(spark, sf_dir, "benchmark")
    )
    return _replace_text(scanned.filter("NOT contaminated"), "clean_text")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. Duplicates get the same result; null and empty texts are unchanged."""
    return _replace_text(secret_scan.scan_secrets(_wrap_rows(docs)), "redacted_text")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence.

    A null or empty text becomes one end token. Duplicates are packed separately, and ties on length are broken by id.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each result is written as Parquet and read back by the next stage."""
    output_folder = OutputFolder(spark, output_dir)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output_folder.write_table(name, stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct alongside ``text``, so operators cannot overwrite its columns."""
    return docs.select(struct("*").alias("document"), "text")


def _replace_text(wrapped: DataFrame, new_text_column: str) -> DataFrame:
    """Unwrap the rows and replace their text, recomputing a numeric ``n_chars`` where the text changed.

    A length that overflows the type of ``n_chars`` becomes null.
    """
    document = col("document").withField("text", col(new_text_column))
    schema = wrapped.schema["document"].dataType
    if "n_chars" in schema.names and isinstance(
        schema["n_chars"].dataType, NumericType
    ):
        new_length = length(new_text_column).try_cast(schema["n_chars"].dataType)
        n_chars = when(col(new_text_column) != col("text"), new_length).otherwise(
            col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return wrapped.select(document.alias("document")).select("document.*")
