"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage.
`sf_dir` contains the `documents`, `labels` and `benchmark` tables. All stages except the last
preserve their input columns. Null text, null or duplicate IDs and empty tables are handled the
same way as in the `stafftally.llm` operators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stafftally.llm.decontamination import drop_contaminated_documents
from stafftally.llm.jobs import packing_plan
from stafftally.llm.line_chunks import drop_repeated_chunks
from stafftally.llm.near_duplicates import drop_near_duplicates
from stafftally.llm.quality import fit_quality_model, score_quality
from stafftally.llm.tables import read_table, stage, exclude_doc_ids


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and drop the documents it rejects. Without labels, drop none."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return exclude_doc_ids(docs, score_quality(docs, model).filter("predicted = 0"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line chunks, drop documents emptied as a result, and recompute `n_chars`."""
    deduped_df = drop_repeated_chunks(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or reparameterised."""
    return drop_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence and an offset within it."""
    # Executor heaps are fully grown after four stages, so Python gets a smaller memory budget
    # than in a standalone run.
    return packing_plan(docs, remembered_words=150_000)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("MinHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), stage_fn.__name__)
    return docs
