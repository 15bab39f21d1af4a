"""Pack tokenized documents into fixed-length sequences with minimal padding.

Documents are split into pieces only when they exceed the context window. A least-squares plan over
the histogram of piece lengths determines which lengths are packed together, and each piece is
assigned to a sequence by its rank within its length class.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    least,
    lit,
    make_valid_utf8,
    raise_error,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from crewledger.llm.batches import slices, expand_counts
from crewledger.llm.corpus import carried, null_to_empty, unpack_with_results
from crewledger.llm.packing_plan import PackingPattern, plan_sequences
from crewledger.llm.tokens import CachingEncoder, read_tokenizer
from crewledger.operators.ordering import add_row_index
from crewledger.session import create_small_df

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_SCHEMA = "slot_class int, first_rank bigint, end_rank bigint, first_sequence bigint, per_sequence int"
_ENCODE_BATCH_BYTES = 1 << 21


def tokenize_and_split(
    docs_df: DataFrame,
    window: int = 1024,
    tokenizer: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each `text` in full, append `eos_id`, and split into pieces of at most `window` tokens.

    Each piece has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and `ids`
    (encoded as little-endian uint32). A null or empty text yields only the EOS token. Every row is treated
    as a separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    tokenizer_definition = read_tokenizer(tokenizer)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or CachingEncoder(tokenizer_definition)
            row_offset = 0
            for texts in slices(batch["text"], _ENCODE_BATCH_BYTES):
                ids, counts = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(counts), eos_id).astype(
                    TOKEN_ID_DTYPE, copy=False
                )
                counts = counts + 1
                row_idx, piece_idx = expand_counts(-(-counts // window))
                lengths = np.minimum(counts[row_idx] - piece_idx * window, window)
                byte_offsets = (
                    np.append(0, np.cumsum(lengths)) * TOKEN_ID_DTYPE.itemsize
                )
                pieces = pa.Array.from_buffers(
                    pa.large_binary(),
                    len(row_idx),
                    [None, *map(pa.py_buffer, (byte_offsets, ids))],
                )
                columns = (
                    batch["doc_id"].take(row_offset + row_idx),
                    piece_idx * window,
                    lengths,
                    counts[row_idx],
                    pieces.cast(pa.binary()),
                )
                yield pa.record_batch(
                    list(columns), ["doc_id", "start", "length", "doc_tokens", "ids"]
                )
                row_offset += len(texts)

    texts_df = docs_df.select(
        col("doc_id").cast("bigint"),
        make_valid_utf8(null_to_empty("text")).alias("text"),
    )
    return texts_df.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def _slots(
    patterns: Sequence[PackingPattern],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield `_SLOT_SCHEMA` rows that map rank ranges within each length class to sequences."""
    next_rank: Counter[int] = Counter()
    next_sequence = 0
    for lengths, repeats in patterns:
        for length, per_sequence in Counter(lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * repeats, next_sequence, per_sequence
            next_rank[length] += per_sequence * repeats
        next_sequence += repeats


def _golden_ratio_permute(
    col_name: str, group_sizes: Sequence[int], group_idx: Column
) -> Column:
    """Permute indices below `group_sizes[group_idx]` with a golden-ratio stride to spread out adjacent values."""
    strides = [
        next(s for s in itertools.count(int(0.618034 * n)) if math.gcd(s, n) == 1)
        for n in group_sizes
    ]
    return (
        col(col_name).cast("decimal(19, 0)")
        * lit(strides)[group_idx]
        % lit(list(group_sizes))[group_idx]
    ).cast("bigint")


def assign_pieces_to_sequences(
    pieces_df: DataFrame,
    window: int = 1024,
    max_classes: int = 256,
    scatter: bool = False,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, both zero-based and contiguous.

    `length` must be between 1 and `window`. All input columns are preserved. Lengths are rounded up into
    at most `max_classes` classes, which bounds the size of the histogram and the plan for any window.

    Pieces in the same length class are assigned in input order. With `scatter`, pieces that are close
    together in the input, such as multiple epochs of one document, are spread across distant sequences.
    """
    bin_width = -(-window // max_classes)
    capacity = window // bin_width
    class_if_valid = when(
        col("length").between(1, window),
        least(ceil(col("length") / bin_width), lit(capacity)),
    )
    length_class = class_if_valid.otherwise(
        raise_error(f"A piece's length must be from 1 to {window}.")
    ).cast("int")
    binned_df = pieces_df.select(
        carried(), "length", length_class.alias("length_class")
    )
    ranked_df = add_row_index(
        binned_df.sortWithinPartitions("length_class"), "rank", ["length_class"]
    )

    histogram = np.zeros(capacity + 1, np.int64)
    for class_idx, count in ranked_df.groupBy("length_class").count().collect():
        histogram[class_idx] = count
    patterns = plan_sequences(histogram)
    if scatter:
        ranked_df = ranked_df.withColumn(
            "rank",
            _golden_ratio_permute("rank", histogram.tolist(), col("length_class")),
        )
    slots_df = broadcast(
        create_small_df(pieces_df.sparkSession, _SLOT_SCHEMA, _slots(patterns))
    )
    assigned_df = ranked_df.join(
        slots_df,
        expr("length_class = slot_class and rank >= first_rank and rank < end_rank"),
    )
    assigned_df = assigned_df.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
    )
    if scatter:
        n_sequences = sum(int(repeats) for _, repeats in patterns)
        assigned_df = assigned_df.withColumn(
            "sequence_id", _golden_ratio_permute("sequence_id", [n_sequences], lit(0))
        )

    # A piece that fills a whole sequence always has offset 0, so it can skip the window function's shuffle.
    fills_sequence = col("length_class") == capacity
    window_spec = Window.partitionBy("sequence_id").orderBy(
        desc("length_class"), "rank"
    )
    short_pieces_df = assigned_df.filter(~fills_sequence).withColumn(
        "offset", F.sum("length").over(window_spec) - col("length")
    )
    assigned_df = short_pieces_df.unionByName(
        assigned_df.filter(fills_sequence).withColumn("offset", lit(0))
    )
    return unpack_with_results(
        assigned_df, {name: col(name) for name in ("sequence_id", "offset")}
    )


def assemble_sequences(
    assigned_df: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate assigned pieces into one row per sequence: `sequence_id`, `n_tokens`, `pieces` and padded `ids`.

    Each sequence is padded to `window` unless its length is already a power of two.
    """
    piece_struct = struct("offset", "doc_id", "start", "length", "ids")
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece_struct)).alias("pieces"),
    )
    n_pad_tokens = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(window - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), n_pad_tokens)
    )
    ids = aggregate(col("pieces.ids"), lit(b""), lambda acc, x: concat(acc, x))
    piece_metadata = transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        piece_metadata.alias("pieces"),
        concat(ids, padding).alias("ids"),
    )
