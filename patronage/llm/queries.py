"""Queries that run each corpus operator with production settings on its full input table in a data directory."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from patronage.functions.expressions import literal, aliased_columns
from patronage.llm import (
    collocations,
    decontamination,
    jaccard,
    licenses,
    merkle,
    mixing,
    packing,
    projection_forest,
    secret_scan,
    surrogates,
    tokenizing,
    toxicity,
    url_filter,
    warc,
)
from patronage.llm.tables import read
from patronage.operators.combine import create_small_dataframe
from patronage.runtime import get_checkpoint_dir
from patronage.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
HELD_OUT = "nvl(crc32(string(doc_id)) % 4 = 2, false)"
TOXICITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
TOP_PHRASE_COUNT = 2000
MANIFEST = "manifest"
SURROGATE_KEY_SETTING = "spark.patronage.surrogateSecret"
_DEMONSTRATION_KEY = "public demonstration key"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and allow/block verdict."""
    records = (dict(zip(("verdict", "host", "path"), rule)) for rule in URL_RULES)
    rules = create_small_dataframe(
        spark, records, "verdict string, host string, path string"
    )
    verdicts = url_filter.filter_urls(
        read(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(
        docs, toxicity_model(docs, read(spark, data_dir, "labels"))
    )
    return scored.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record and payload metadata."""
    pages = read(spark, data_dir, "pages")
    archives = warc.write_pages(
        pages, f"{output_dir or get_checkpoint_dir(spark)}/archives"
    )
    records = warc.summarize_records(warc.read_chunks(archives))
    page_id, refers_to = (
        col(name).cast(pages.schema["page_id"].dataType)
        for name in ("page_id", "refers_to")
    )
    return records.select(
        page_id, "payload_bytes", "payload_digest", "record_type", refers_to
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, using the key in ``spark.patronage.surrogateSecret``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can test guesses against these surrogates",
            SURROGATE_KEY_SETTING,
        )
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = surrogates.replace_personal_data(docs, key or _DEMONSTRATION_KEY)
    return pseudonymized.withColumn("kinds", array_join("kinds", ","))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.9 over 3-word shingles."""
    return jaccard.jaccard_join(
        read(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and return a digest of the matched items."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    contamination = decontamination.find_contamination(
        docs, read(spark, data_dir, "benchmark")
    )
    item_columns = aliased_columns(
        n_items="bigint(size(items))", items_sha256="sha2(array_join(items, ','), 256)"
    )
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's secrets: counts and a digest of rule matches, and the full match spans of all."""
    scanned = secret_scan.scan_secrets(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    kinds = literal([*(rule.kind for rule in secret_scan.RULES), "random"])

    def serialize_spans(spans: str) -> str:
        text = "concat_ws(':', span.kind, span.match_start, span.end)"
        entry = f"struct(span.match_start, array_position({kinds}, span.kind), {text} AS text)"
        return f"array_join(sort_array(transform({spans}, span -> {entry})).text, ',')"

    counts = {
        f"n_{rule.kind}": f"bigint(size(filter(spans, span -> span.kind = '{rule.kind}')))"
        for rule in secret_scan.RULES
    }
    rule_spans = serialize_spans("filter(spans, span -> span.kind != 'random')")
    return scanned.select(
        "doc_id",
        *aliased_columns(
            **counts,
            base_sha256=f"sha2({rule_spans}, 256)",
            spans=serialize_spans("spans"),
        ),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions, the licenses it names or quotes, and its coverage score."""
    scanned = licenses.scan_licenses(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    findings = aliased_columns(
        n_base="bigint(size(phrases))",
        first_word="array_min(phrases.first_word)",
        last_word="array_max(phrases.first_word)",
        base_labels="array_join(array_sort(array_distinct(phrases.label)), ',')",
        labels="array_join(array_sort(array_union(phrases.label, licenses.label)), ',')",
    )
    return scanned.select("doc_id", "n_words", *findings, "score")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's component, link count and ``kept`` flag at a cosine threshold of 0.93 within its label."""
    return projection_forest.near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), 0.93, group_column="label"
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack document chunks into 2048-token sequences and return each chunk's sequence and offset."""
    return pack_documents(read(spark, data_dir, "documents"), tokenizer_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, applying ``SOURCE_WEIGHTS`` to the sources in order."""
    plan = mixing.plan_mix(
        read(spark, data_dir, "documents"),
        SOURCE_WEIGHTS,
        total_share=1.0,
        max_copies=3,
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def publish_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the documents' Merkle manifest and return the per-language subroots and the root."""
    manifest = merkle.build_manifest(read(spark, data_dir, "documents"))
    manifest.save(OutputFolder(spark, output_dir), MANIFEST)
    return manifest.subroots().withColumnRenamed("group", "lang")


def verify_documents(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Verify the documents against the manifest that ``publish_manifest`` saved in ``output_dir``."""
    manifest = merkle.Manifest.load(OutputFolder(spark, output_dir), MANIFEST)
    return _verification_report(manifest, read(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among 2- to 5-grams that occur at least 100 times."""
    counts = collocations.count_phrases(
        read(spark, data_dir, "documents"), min_count=100, max_words=5
    )
    top_phrases = collocations.top_phrases(
        collocations.score_phrases(counts, covered_pct=100), TOP_PHRASE_COUNT
    )
    metrics = aliased_columns(a="frequency", l="left", r="right", n="n_words")
    return top_phrases.select(
        *aliased_columns(lang="group", rank="bigint(rank)"), "phrase", *metrics, "score"
    )


def audit_copy(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """Verify a copy of the documents against a manifest built from the originals."""
    return _verification_report(merkle.build_manifest(docs), copy)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents. ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packing.pack_pieces(
        tokenizing.tokenize_into_pieces(docs, path, SEQUENCE_TOKENS, with_ids=False),
        SEQUENCE_TOKENS,
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labeled documents, holding out a quarter for evaluation."""
    return toxicity.fit_toxicity(docs, labels.filter(f"NOT {HELD_OUT}"))


def _verification_report(manifest: merkle.Manifest, docs: DataFrame) -> DataFrame:
    proof = merkle.proof_digest(col("proof")).alias("proof_sha256")
    results = merkle.verify(manifest, docs).withColumnRenamed("id", "doc_id")
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified"
    )
