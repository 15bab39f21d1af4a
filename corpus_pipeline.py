"""Pipeline that turns raw documents into token id chunks, each assigned a position in a training sequence.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages but the last preserve the `documents` schema, and every stage returns empty output for empty input.
`packing.assemble_sequences` concatenates the last stage's chunks into padded sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from crewledger.llm import queries
from crewledger.llm.corpus import read_table
from crewledger.llm.line_dedup import drop_common_lines
from crewledger.llm.mixing import assign_cyclic_weights, materialize_mix, mix_sources
from crewledger.llm.near_dedup import drop_near_duplicates
from crewledger.llm.packing import tokenize_and_split, assign_pieces_to_sequences
from crewledger.llm.quality_classifier import fit_on_texts, score_quality
from crewledger.session import new_scratch_path
from crewledger.sources import files

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SUCCESS_MARKER = "finished.txt"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Each batch is copied several times off-heap, on top of a heap that the shuffle stages have already filled.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def _select_with_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns, plus the full row as a struct so its output cannot overwrite any column."""
    return docs.select(*columns, struct("*").alias("original"))


def _unpack_with_updated_text(rows: DataFrame) -> DataFrame:
    original = col("original").withField("text", col("text"))
    return rows.select(
        original.withField("n_chars", length("text").cast("bigint")).alias("row")
    ).select("row.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels and filter out documents that score below the threshold.

    Texts that are null, empty or have no letters are dropped. Duplicate rows and null ids are scored as usual.
    """
    _limit_arrow_batch_size(spark)
    model = fit_on_texts(docs, queries.read_training_labels(spark, sf_dir))
    scored_df = score_quality(_select_with_original_row(docs, "text"), model)
    return scored_df.filter(col("score") >= queries.MIN_QUALITY_SCORE).select(
        "original.*"
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that occur in many documents, keeping each in only one document.

    No rows are dropped, and null or empty texts are unchanged. Rows with the same id, or null ids, count as one document.
    """
    return _unpack_with_updated_text(
        drop_common_lines(_select_with_original_row(docs, "doc_id", "text"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Null and empty texts form one cluster, and duplicate rows collapse to one. Unrelated texts that share
    an id are both kept, as are all rows with a null id.
    """
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled documents keep their ids.

    Null and empty texts have no words to sample and are dropped. A null source is treated as a separate
    source, and duplicate rows are counted individually.
    """
    weights = assign_cyclic_weights(docs, queries.WEIGHT_CYCLE)
    rows = _select_with_original_row(docs, "doc_id", "source", "text")
    return _unpack_with_updated_text(
        materialize_mix(
            mix_sources(rows, weights, queries.MIX_FACTOR, queries.MAX_EPOCHS)
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and sequence position. A document's epochs are placed far apart.

    A null or empty text yields only the end token. Every row is a document, even if its id is null or duplicated.
    """
    _limit_arrow_batch_size(spark)
    packed_df = assign_pieces_to_sequences(
        tokenize_and_split(docs), scatter=True
    ).withColumn("ids_crc32", crc32("ids"))
    return packed_df.select(*queries.PIECE_COLUMNS, "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def get_completed_stage_path(spark: SparkSession, output: str, name: str) -> str | None:
    """Return a stage's output directory, or None if no attempt has completed."""
    marker_path = f"{output}/{name}/{_SUCCESS_MARKER}"
    return (
        f"{output}/{name}/{files.read_text(spark, marker_path)}"
        if files.exists(spark, marker_path)
        else None
    )


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to Parquet as the next stage's input.

    Each attempt writes to a new directory under `<output>/<stage>`, or in scratch space, and is recorded in a
    success marker once complete. A rerun with the same `output` resumes after the last completed stage.
    """
    output = output or new_scratch_path(spark)
    had_batch_size = spark.conf.get(_ARROW_BATCH_BYTES, None) is not None
    docs = read_table(spark, sf_dir, "documents")
    try:
        for name, stage in STAGES:
            if not get_completed_stage_path(spark, output, name):
                attempt_id = uuid.uuid4().hex
                stage(spark, docs, sf_dir).write.parquet(
                    f"{output}/{name}/{attempt_id}"
                )
                files.create_text(
                    spark, f"{output}/{name}", _SUCCESS_MARKER, attempt_id
                )
            docs = spark.read.parquet(get_completed_stage_path(spark, output, name))
    finally:
        if not had_batch_size:
            spark.conf.unset(_ARROW_BATCH_BYTES)
    return docs
