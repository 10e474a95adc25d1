"""Ready-to-run jobs that apply the corpus operators to a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, crc32, lit

from stafftally.llm import (
    decontamination,
    language_model,
    line_chunks,
    near_duplicates,
    neighbours,
    packing,
    passages,
    privacy,
    quality,
    tokens,
    warc,
)
from stafftally.llm.identifiers import IDENTIFIER_KINDS
from stafftally.llm.minhash import LSHConfig
from stafftally.llm.tables import in_first_fold, read_table, get_document_texts
from stafftally.workspace import new_folder

TOKENIZER_FILE = "word_bpe_49k.json"


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    documents = read_table(spark, sf_dir, "documents")
    return passages.remove_passages(
        documents, passages.find_repeated_passages(documents)
    )


def group_near_duplicates(
    spark: SparkSession, sf_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    documents = read_table(spark, sf_dir, "documents")
    return near_duplicates.near_duplicate_groups(documents, LSHConfig(threshold))


def packing_plan(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 4096,
    remembered_words: int = tokens.WORD_CACHE_SIZE,
) -> DataFrame:
    """Assign each document piece to a sequence, replacing its token ids with a checksum."""
    tokenizer_file = tokens.resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    pieces = tokens.tokenize_into_pieces(
        documents, tokenizer_file, capacity, remembered_words=remembered_words
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def pack_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return a plan that bin-packs all documents into sequences of 4,096 tokens."""
    return packing_plan(read_table(spark, sf_dir, "documents"), tokenizer_dir)


def classify_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels for evaluation."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_first_fold(5)
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    scores = quality.score_quality(
        documents, quality.fit_quality_model(documents, labels)
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def audit_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's identifier counts, a hash of their spans, and all spans to redact.

    `spans` uses the format `kind:start:end`, so the report itself contains no personal data.
    """

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    documents = read_table(spark, sf_dir, "documents")
    spans_by_doc = privacy.find_private_spans(documents).groupBy("doc_id")
    spans_by_doc = spans_by_doc.agg(privacy.collect_sorted_spans().alias("found"))
    joined = (
        get_document_texts(documents)
        .select("doc_id")
        .join(spans_by_doc, "doc_id", "left")
    )
    identifiers = f"filter(found, s -> s.kind != '{privacy.REVEALING_KIND}')"
    return joined.withColumn("found", coalesce("found", array())).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(found, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in IDENTIFIER_KINDS
        ),
        f"sha2({format_spans_sql(identifiers)}, 256) AS base_sha256",
        f"{format_spans_sql('found')} AS spans",
    )


def search_neighbours(
    spark: SparkSession, sf_dir: str, query_every: int = 20, k: int = 20
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is a multiple of `query_every`."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % query_every == 0)
    return neighbours.search_index(neighbours.build_index(embeddings), queries, k)


def archive_pages(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's record metadata."""
    pages = read_table(spark, sf_dir, "pages")
    files = warc.write_archives(pages, out_dir or new_folder(spark, "archives"))
    return warc.read_archives(files, with_payloads=False).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def score_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on a 90% split."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_first_fold(10)
    model = language_model.train_language_model(documents.filter(~held_out))
    return language_model.score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def flag_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items, verbatim or re-parameterised."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated_documents(documents, benchmark)


def remove_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from the documents, keeping the first occurrence."""
    return line_chunks.remove_repeated_chunks(read_table(spark, sf_dir, "documents"))
