"""Format conversations with typed content parts for training.

Each turn is rendered as `<|im_start|>role`, a newline, its content, `<|im_end|>` and a newline.
Attachments become numbered placeholders such as `<|image_2|>`. Every control token starts with `<|`,
and that sequence is escaped in message text to prevent control token injection.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_last,
    col,
    expr,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewledger.llm.batches import start_offsets
from crewledger.llm.corpus import null_to_empty
from crewledger.llm.tokens import CachingEncoder, read_tokenizer
from crewledger.operators.ordering import (
    apply_by_group_size,
    build_id_buckets,
    add_sorted_row_index,
    add_running_aggregates,
    running_sum,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

_SEGMENT_SCHEMA = """conv_id bigint, stretch bigint, segment int, n_turns bigint, text string,
    loss_spans array<struct<start: bigint, end: bigint>>,
    attachments array<struct<placeholder: string, type: string, uri: string, turn: bigint, start: bigint,
        n_tokens: bigint>>,
    n_tokens bigint"""
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ATTACHMENT_KINDS = ("image", "audio", "document", "file")
_BATCH_CHARS = 1 << 22

Part = dict[str, Any]


class ChatTemplate(NamedTuple):
    """Settings for loss masking, attachment token counts and segment size.

    Text from `learned_roles` contributes to the loss. An image costs one token per square patch of side
    `patch_pixels`. An attachment of unknown size or type costs `default_tokens`. A segment holds up to
    `segment_turns` turns, and ends early after the turn that brings its length to `segment_chars`.
    """

    learned_roles: tuple[str, ...] = ("assistant",)
    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 512
    default_tokens: int = 256
    segment_turns: int = 256
    segment_chars: int = 1 << 20


def escape(text: str) -> str:
    """Insert a backslash after each `<` that is followed by a pipe or a backslash."""
    return text.replace("<\\", "<\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Undo `escape`."""
    return text.replace("<\\", "<")


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into one (role, unescaped content) pair per turn."""
    return [
        (unquote(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(formatted)
    ]


def _get_part_dimension(part: Part, name: str) -> float:
    value = part.get(name)
    return value if value is not None and 0 < value < 2**31 else 0


class PartFlattener:
    """Visitor that renders the parts of consecutive turns into one segment.

    Placeholder numbering continues from `seen`, the count of earlier attachments of each kind.
    """

    def __init__(self, template: ChatTemplate, seen: Mapping[str, int] | None = None):
        self.template = template
        self.output: list[str] = []
        self.plain_runs: list[str] = []
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple] = []
        self.n_chars = self.n_turns = self.n_reserved_tokens = 0
        self.seen = Counter(seen)
        self._waiting: list[str] = []
        self._turn, self._is_learned = None, False

    def add_turn(
        self, turn: int | None, role: str, parts: Iterable[Part | None]
    ) -> None:
        """Append one turn to the segment."""
        visitors = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        self._turn, self._is_learned = turn, role in self.template.learned_roles
        self._write_control(TURN_START)
        self._write_plain(f"{quote(role)}\n")
        for part in filter(None, parts):
            visitors.get(part.get("type") or "text", self.visit_other)(part)
        self._write_control(TURN_END)
        self._write_plain("\n")
        self.n_turns += 1

    def visit_text(self, part: Part) -> None:
        """Buffer a text part. Adjacent parts are escaped together so a control token cannot form across them."""
        self._waiting.append(part.get("text") or "")

    def visit_image(self, part: Part) -> None:
        """Add an image attachment that costs one token per patch."""
        n_cols, n_rows = (
            math.ceil(_get_part_dimension(part, side) / self.template.patch_pixels)
            for side in ("width", "height")
        )
        self._attach("image", part, n_cols * n_rows)

    def visit_audio(self, part: Part) -> None:
        """Add an audio attachment with a token count proportional to its duration."""
        self._attach(
            "audio",
            part,
            math.ceil(
                _get_part_dimension(part, "seconds") * self.template.tokens_per_second
            ),
        )

    def visit_document(self, part: Part) -> None:
        """Add a document attachment with a token count proportional to its page count."""
        self._attach(
            "document",
            part,
            math.ceil(
                _get_part_dimension(part, "pages") * self.template.tokens_per_page
            ),
        )

    def visit_other(self, part: Part) -> None:
        """Add a part of unknown type as a generic file attachment."""
        self._attach("file", part, 0)

    def _attach(self, kind: str, part: Part, n_tokens: int) -> None:
        self.seen[kind] += 1
        placeholder = f"<|{kind}_{self.seen[kind]}|>"
        n_tokens = n_tokens or self.template.default_tokens
        self._write_control(placeholder, n_tokens)
        start = self.n_chars - len(placeholder)
        self.attachments.append(
            (placeholder, part["type"], part.get("uri"), self._turn, start, n_tokens)
        )

    def _write_control(self, control_token: str, n_tokens: int = 1) -> None:
        if text := escape("".join(self._waiting)):
            if self._is_learned:
                self.loss_spans.append((self.n_chars, self.n_chars + len(text)))
            self._write_plain(text)
        self._waiting = []
        self.output.append(control_token)
        self.n_chars += len(control_token)
        self.n_reserved_tokens += n_tokens

    def _write_plain(self, text: str) -> None:
        self.output.append(text)
        self.plain_runs.append(text)
        self.n_chars += len(text)


def _iter_segments(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[tuple[tuple, PartFlattener]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, turns in itertools.groupby(
        rows, lambda row: (row["conv_id"], row["stretch"])
    ):
        segment_index, flattener = 0, None
        for turn in turns:
            flattener = flattener or PartFlattener(
                template, {kind: turn.get(kind) or 0 for kind in _ATTACHMENT_KINDS}
            )
            if (
                flattener.n_chars >= template.segment_chars
                or flattener.n_turns >= template.segment_turns
            ):
                yield (*key, segment_index), flattener
                segment_index = segment_index + 1
                flattener = PartFlattener(template, flattener.seen)
            flattener.add_turn(turn["turn"], turn["role"], turn["parts"] or [])
        yield (*key, segment_index), flattener


def _to_record_batch(
    segments: list[tuple[tuple, PartFlattener]],
    encoder: CachingEncoder,
    schema: pa.Schema,
) -> pa.RecordBatch:
    runs = pa.array(
        [run for _, segment in segments for run in segment.plain_runs],
        pa.large_string(),
    )
    n_runs = np.array([len(segment.plain_runs) for _, segment in segments])
    n_plain_tokens = np.add.reduceat(
        encoder.encode(runs)[1], start_offsets(n_runs)
    ).tolist()
    rows = [
        (
            *key,
            segment.n_turns,
            "".join(segment.output),
            segment.loss_spans,
            segment.attachments,
            segment.n_reserved_tokens + n_plain,
        )
        for (key, segment), n_plain in zip(segments, n_plain_tokens)
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _with_attachment_offsets(turns: DataFrame, buckets: Sequence[Column]) -> DataFrame:
    """Add a column per attachment kind with its count over the conversation's earlier `stretch` values."""
    if "type" not in turns.schema["parts"].dataType.elementType.names:
        return turns

    def count_attachments(kind: str) -> Column:
        def matches_kind(part_type: Column) -> Column:
            return (
                ~part_type.isin("", "text", *_ATTACHMENT_KINDS[:-1])
                if kind == "file"
                else part_type == kind
            )

        return F.sum(array_size(F.filter("parts.type", matches_kind))).alias(kind)

    totals = turns.groupBy("conversation", "stretch").agg(
        *map(count_attachments, _ATTACHMENT_KINDS)
    )
    running_sums = {kind: running_sum(col(kind)) for kind in _ATTACHMENT_KINDS}
    return turns.join(
        add_running_aggregates(
            totals, ["conversation"], ["stretch"], buckets, **running_sums
        ),
        ["conversation", "stretch"],
    )


def format_chats(
    turns: DataFrame,
    parts: Column | None = None,
    template: ChatTemplate = ChatTemplate(),
    tokenizer: str | None = None,
) -> DataFrame:
    """Format rows with `conv_id`, `turn` and `role` into conversation segments.

    Content comes from `parts`, an array of `PART_TYPE` whose unused fields may be omitted, and defaults
    to the `text` column. A typical conversation produces one segment. A very large one is split across
    tasks into several, ordered by `stretch` and `segment`; their concatenation does not depend on the
    split points. Each segment has `n_turns`, `text`, the `loss_spans` of the text to train on (code
    point offsets, end exclusive), its `attachments` in order, and `n_tokens`, which counts each turn
    marker as one token and each attachment at its expanded size.

    Null roles, texts and parts are treated as empty. Null turn numbers sort last, ties are broken by
    role and content, and duplicate rows are kept. Rows with a null `conv_id` form one conversation.
    Other columns are ignored.
    """
    tokenizer_definition = read_tokenizer(tokenizer)
    schema = StructType.fromDDL(_SEGMENT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, buffer, n_chars = None, [], 0
        for key, segment in _iter_segments(batches, template):
            encoder = encoder or CachingEncoder(tokenizer_definition)
            buffer.append((key, segment))
            n_chars += segment.n_chars
            if n_chars >= _BATCH_CHARS:
                yield _to_record_batch(buffer, encoder, arrow_schema)
                buffer, n_chars = [], 0
        if buffer:
            yield _to_record_batch(buffer, encoder, arrow_schema)

    def partition_and_format(df: DataFrame, buckets: Sequence[Column]) -> DataFrame:
        sort_columns = [asc_nulls_last("turn"), "role", "parts"]
        df = df.withColumn("stretch", lit(0))
        if buckets:
            df = add_sorted_row_index(
                df, ["conversation"], sort_columns, "place", crowded=True
            )
            df = df.withColumn("stretch", expr(f"place div {template.segment_turns}"))
            df = _with_attachment_offsets(df, buckets)
        partitioned_df = df.drop("conversation").repartition("conv_id", "stretch")
        return partitioned_df.sortWithinPartitions(
            "conv_id", "stretch", *sort_columns
        ).mapInArrow(format_partition, schema)

    if parts is None:
        parts = array(struct(make_valid_utf8(null_to_empty("text")).alias("text")))
    normalized_df = turns.select(
        col("conv_id").cast("bigint"),
        struct("conv_id").alias("conversation"),
        col("turn").cast("bigint"),
        make_valid_utf8(null_to_empty("role")).alias("role"),
        parts.alias("parts"),
    )
    return apply_by_group_size(
        normalized_df,
        ["conversation"],
        build_id_buckets("stretch"),
        partition_and_format,
    )
