"""Run each corpus operator with its production settings on a directory of tables.

These queries return one compact, verifiable row per document, chunk or neighbour. To get the
underlying texts, spans and token ids, call the operators directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from crewledger.llm.chat import format_chats
from crewledger.llm.chat_audit import audit_chats
from crewledger.llm.corpus import null_to_empty, read_table, word_count
from crewledger.llm.language_id import fit_language_identifier, identify_languages
from crewledger.llm.license_scan import CORE_PHRASES, scan_licenses
from crewledger.llm.line_dedup import drop_common_lines
from crewledger.llm.mixing import assign_cyclic_weights, mix_sources
from crewledger.llm.near_dedup import find_near_duplicate_clusters
from crewledger.llm.neighbours import build_index, search
from crewledger.llm.packing import tokenize_and_split, assign_pieces_to_sequences
from crewledger.llm.prefix_trie import build_trie, compute_end_digests
from crewledger.llm.quality_classifier import fit_discriminant, extract_features
from crewledger.llm.quality_rules import apply_quality_rules
from crewledger.llm.secret_scan import scan_secrets
from crewledger.llm.whitening import (
    fit_whitener,
    identity_error,
    is_valid_vector,
    whiten,
)
from crewledger.session import materialize

MIN_QUALITY_SCORE = 0.3
WEIGHT_CYCLE = (3, 1, 2)
MIX_FACTOR = 1.5
MAX_EPOCHS = 2
WHITENED_COMPONENTS = 8
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)

_CORE_SECRET_KINDS = ("assign", "access", "hex")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classifier's training labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(build_index(embeddings), embeddings.filter("vec_id % 100 = 0"))


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, dropped boilerplate line count and digest of the cleaned text."""
    cleaned = drop_common_lines(_read_texts(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    ).rows
    mixed = mix_sources(
        sizes,
        assign_cyclic_weights(sizes, WEIGHT_CYCLE),
        MIX_FACTOR,
        MAX_EPOCHS,
        size=col("size"),
    )
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from the nearest language and quality rule result."""
    return apply_quality_rules(_read_texts(spark, data_dir)).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences and its token id checksum."""
    pieces = (
        tokenize_and_split(_read_texts(spark, data_dir))
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return assign_pieces_to_sequences(pieces).select(*PIECE_COLUMNS)


def chat_digests(
    spark: SparkSession, data_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format all conversations, including any `extra_turns`, and return audit counts and digests for each."""
    turns = read_table(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    return audit_chats(
        format_chats(turns if extra_turns is None else turns.unionByName(extra_turns))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the three core kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(spans, ",")

    return scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _CORE_SECRET_KINDS
        ),
        sha2(format_spans(filter_by_kind(*_CORE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        size(F.filter("findings", lambda finding: finding["linked"]))
        .cast("bigint")
        .alias("n_linked"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the holdout labels."""
    features = materialize(extract_features(_read_texts(spark, data_dir))).rows
    model = fit_discriminant(features, read_training_labels(spark, data_dir))
    scored = features.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score("statistics").alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and terms, and the positions of the four core phrases."""
    core_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*CORE_PHRASES)
    )
    scanned = scan_licenses(_read_texts(spark, data_dir)).withColumn(
        "core", core_notices
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("core").cast("bigint").alias("n_base"),
        array_min("core.word").alias("first_word"),
        array_max("core.word").alias("last_word"),
        array_join(sort_array(array_distinct("core.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        "terms",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, whether it is the retained copy, and its closest match."""
    return find_near_duplicate_clusters(_read_texts(spark, data_dir))


def summarize_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return statistics for each prefix trie node, with a digest of the conversations that end there."""
    nodes, ends = build_trie(turns, conversations)
    summary = nodes.join(compute_end_digests(ends), "node", "left").drop(
        "node", "parent", "turn_key", "size"
    )
    return summary.withColumn(
        "ends_sha256", coalesce("ends_sha256", sha2(lit(""), 256))
    )


def whitening_report(embeddings: DataFrame) -> DataFrame:
    """Return the leading whitened coordinates of integer vectors, one per row, with fit diagnostics.

    `deviation` is a vector's squared distance from the mean times `n` squared. It is exact, or null on bigint overflow.
    """
    whitener = fit_whitener(embeddings, WHITENED_COMPONENTS)
    n = lit(whitener.moments.n).cast("bigint")
    sums = lit(whitener.moments.sums.tolist()).try_cast("array<bigint>")
    diffs = zip_with(
        "embedding",
        sums,
        lambda x, s: try_subtract(try_multiply(n, coalesce(x, lit(0))), s),
    )
    deviation = aggregate(
        diffs, lit(0).cast("bigint"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    projected = whiten(embeddings.filter(is_valid_vector("embedding")), whitener)
    projected = materialize(
        projected.select("vec_id", deviation.alias("deviation"), "whitened")
    ).rows
    return projected.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(whitener.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        lit(identity_error(projected)).alias("identity_error"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained with 25% of the documents held out.

    `accepted_lang` is the predicted language, or `und` if the text matches that language too poorly.
    """
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    identifier = fit_language_identifier(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    return identify_languages(_read_texts(spark, data_dir), identifier).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest_language").alias("lang_pred"),
        col("confidence").alias("score"),
        "cross_entropy",
        col("language").alias("accepted_lang"),
    )
