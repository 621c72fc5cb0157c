"""Rebuild conversations from an event log and format them for training.

Each event belongs to the message identified by ``conv_id``, ``turn`` and ``message_id``. A
message's events are applied in ``seq`` order according to their ``kind``:

* ``delta`` appends its ``text``, as in a streamed response;
* ``edit`` replaces the message text, and later deltas are ignored;
* ``regenerate`` replaces the message text, and later deltas are appended;
* ``delete`` removes the message, unless a later edit or regeneration restores it.

Superseded events are pruned map-side where possible. The rest are shuffled once, sorted by Spark
and folded as a stream, so a task holds one output row at a time. Only very long conversations are
split across tasks, into parts with a fixed number of turns.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmloom.llm.bloom import might_contain
from filmloom.llm.chat_template import parse, render, unescape
from filmloom.llm.corpus import long_id, sanitized_text
from filmloom.operators.reshape import union_all
from filmloom.operators.running import with_running_aggregates
from filmloom.workspace import stage

FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, piece bigint, n_turns bigint, text string,"
    " loss_spans array<struct<start: bigint, end: bigint>>"
)
DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint"
)
_DIGESTS_PER_BATCH = 4096
_CHARS_PER_BATCH = 2**22
_MESSAGE_KEY_COLUMNS = ["conv_id", "turn", "message_id"]
_RESET_EVENT_TYPES = ["edit", "regenerate", "delete"]


class _Event(NamedTuple):
    """A chat log event. The field order defines the sort order."""

    conv_id: int | None
    part: int | None
    turn: int | None
    message_id: Any
    seq: int | None
    kind: str | None
    role: str | None
    text: str
    is_split: bool


def format_chats(
    events: DataFrame, turns_per_part: int = 1024, piece_chars: int = 2**22
) -> DataFrame:
    """Fold ``events`` into final messages and render them in order with the chat template.

    Each row has the ``text`` of ``n_turns`` turns and ``loss_spans`` marking the assistant's text
    as zero-based, end-exclusive code point offsets. A conversation is one row unless it is very
    long: a new ``part`` starts every ``turns_per_part`` turns, regardless of their numbering, and
    within a part a new ``piece`` starts after the message that reaches ``piece_chars``. Messages
    are never split, and concatenating the rows' texts in order gives the exact unsplit text.

    Duplicate events are applied once; other ties on ``seq`` are broken by kind, role and text.
    Messages in the same turn are ordered by id. Nulls sort first, and null is a valid key. Null
    text is treated as empty, a message's role is its last non-null role (empty if there is none),
    and events of unknown kind are ignored. A conversation with no remaining messages produces no
    rows, nor does an empty log.
    """
    return union_all(
        *(
            _rebuild_conversations(df, piece_chars)
            for df in _assign_parts(events, turns_per_part)
        )
    )


def digest_chats(events: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Format events like ``format_chats`` and parse the output into one digest per conversation.

    Each row has ``n_turns``, the SHA-256 of the newline-terminated roles and texts, the code point
    count and SHA-256 of the text under the loss mask, and the length of the formatted text. Hashing
    is sequential, so a split conversation is streamed through a single task, one piece at a time.
    """
    schema = StructType.fromDDL(DIGEST_SCHEMA)
    row_type = pa.struct(to_arrow_schema(schema))

    def digest_partition(batches):
        pieces = (row.as_py() for batch in batches for row in batch.to_struct_array())
        rows = (
            _digest_conversation(*group)
            for group in groupby(pieces, lambda piece: piece["conv_id"])
        )
        while chunk := list(islice(rows, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    unsplit_df, *split_dfs = (
        _rebuild_conversations(df, _CHARS_PER_BATCH)
        for df in _assign_parts(events, turns_per_part)
    )
    sort_cols = "conv_id", "part", "piece"
    sorted_dfs = (
        df.repartition("conv_id").sortWithinPartitions(*sort_cols) for df in split_dfs
    )
    return union_all(
        *(df.mapInArrow(digest_partition, schema) for df in (unsplit_df, *sorted_dfs))
    )


def _digest_conversation(conv_id: int | None, pieces: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for piece in pieces:
        formatted_chars += len(piece["text"])
        for role, text in parse(piece["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in piece["loss_spans"]:
            loss_text = unescape(piece["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _assign_parts(events: DataFrame, turns_per_part: int) -> list[DataFrame]:
    """Add ``part``, returning one DataFrame for short conversations and one for any long ones."""
    normalized = events.select(
        long_id("conv_id"),
        long_id("turn"),
        "message_id",
        "seq",
        "kind",
        "role",
        sanitized_text(),
    )
    unsplit_cols = {"part": lit(0).cast("bigint"), "is_split": lit(False)}
    turns = normalized.select("conv_id", "turn").distinct()
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = stage(
        turn_counts.filter(col("count") > turns_per_part).select("conv_id")
    )
    if long_conv_ids.isEmpty():
        return [normalized.withColumns(unsplit_cols)]

    is_long = might_contain(col("conv_id"), long_conv_ids)
    join_key = struct("conv_id", "turn")
    long_conv_turns = turns.filter(is_long).withColumn("n", lit(1))
    parts = with_running_aggregates(
        long_conv_turns, ["conv_id"], ["turn"], sums=["n"]
    ).select(
        join_key.alias("key"),
        expr(f"n_before DIV {turns_per_part:d} AS part"),
        (col("n_total") > turns_per_part).alias("is_split"),
    )
    split_df = (
        normalized.filter(is_long)
        .withColumn("key", join_key)
        .join(parts, "key")
        .drop("key")
    )
    return [normalized.filter(~is_long).withColumns(unsplit_cols), split_df]


def _rebuild_conversations(df: DataFrame, piece_chars: int) -> DataFrame:
    schema = StructType.fromDDL(FORMATTED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def rebuild_partition(batches):
        events = (
            _Event(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )
        rows = _format_rows((event for event, _ in groupby(events)), piece_chars)
        for chunk in _batch_by_size(
            rows, _CHARS_PER_BATCH, lambda row: len(row["text"])
        ):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    df = df.mapInArrow(_drop_replaced, df.schema.toNullable()).select(*_Event._fields)
    sorted_df = df.repartition("conv_id", "part").sortWithinPartitions(*_Event._fields)
    return sorted_df.mapInArrow(rebuild_partition, schema)


def _drop_replaced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each batch, drop events superseded by a later reset event with a non-null role."""
    is_reset = pc.field("kind").isin(_RESET_EVENT_TYPES) & pc.field("role").is_valid()
    is_replaced = pc.field("seq") < pc.field("seq_max")
    for batch in batches:
        events = pa.table(batch)
        resets = events.filter(is_reset).group_by(
            _MESSAGE_KEY_COLUMNS, use_threads=False
        )
        events = events.join(
            resets.aggregate([("seq", "max")]), _MESSAGE_KEY_COLUMNS, use_threads=False
        )
        current_events = events.filter(is_replaced.is_null() | ~is_replaced)
        yield from current_events.select(batch.schema.names).to_batches()


def _format_rows(events: Iterable[_Event], piece_chars: int) -> Iterator[dict]:
    parts = groupby(events, attrgetter("conv_id", "part", "is_split"))
    for (conv_id, part, is_split), part_events in parts:
        messages = (
            _fold_message_events(group)
            for _, group in groupby(part_events, attrgetter("turn", "message_id"))
        )
        pieces = _batch_by_size(
            filter(None, messages), piece_chars, lambda turn: 1 + sum(map(len, turn))
        )
        if is_split and part == 0:
            # Later parts need the start marker, even if every message in this part was deleted.
            pieces = chain([next(pieces, [])], pieces)
        for piece, turns in enumerate(pieces):
            text, spans = render(turns, is_continued=part > 0 or piece > 0)
            row_key = {"conv_id": conv_id, "part": part, "piece": piece}
            yield row_key | {"n_turns": len(turns), "text": text, "loss_spans": spans}


def _fold_message_events(events: Iterable[_Event]) -> tuple[str, str] | None:
    """Return a message's role and final text, or None if it was deleted or has no valid events."""
    role, fragments, accepts_deltas = "", [], True
    for event in events:
        if event.kind == "delta" and accepts_deltas:
            fragments.append(event.text)
        elif event.kind in ("edit", "regenerate"):
            fragments = [event.text]
            accepts_deltas = event.kind == "regenerate"
        elif event.kind == "delete":
            fragments, accepts_deltas = [], False
        else:
            continue
        role = role if event.role is None else event.role
    return (role, "".join(fragments)) if fragments else None


def _batch_by_size(items: Iterable, target_size: int, size_fn) -> Iterator[list]:
    """Group items into batches, flushing each once its total size reaches ``target_size``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
