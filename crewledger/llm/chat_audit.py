"""Parse formatted conversations to verify that turns round-trip unchanged and the loss mask is correct."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewledger.llm.chat import parse_turns, unescape

_AUDIT_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_attachments bigint, n_tokens bigint"""


def _audit_conversation(
    conv_id: int | None, segments: Iterable[dict[str, Any]]
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = n_attachments = n_tokens = 0
    for segment in segments:
        for role, content in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in segment["loss_spans"]:
            text = unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
        n_chars += len(segment["text"])
        n_attachments += len(segment["attachments"])
        n_tokens += segment["n_tokens"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
        n_attachments,
        n_tokens,
    )


def audit_chats(segments: DataFrame) -> DataFrame:
    """Return one audit row per conversation, computed only from the output of `format_chats`.

    `turns_sha256` hashes the role, a newline, the content and a newline for every turn. `loss_sha256`
    hashes the unescaped text under the loss mask. Hashing is sequential, so a conversation's segments
    stream through a single task, which holds only one batch in memory at a time.
    """
    schema = StructType.fromDDL(_AUDIT_SCHEMA)
    row_type = pa.struct(to_arrow_schema(schema))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        audit_rows = itertools.starmap(
            _audit_conversation, itertools.groupby(rows, lambda row: row["conv_id"])
        )
        for chunk in itertools.batched(audit_rows, 4096):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    sorted_df = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "stretch", "segment"
    )
    return sorted_df.mapInArrow(audit_partition, schema)
