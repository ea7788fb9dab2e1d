"""Rebuild conversations from event logs and format them for training."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, BREAK, END = "<|im_start|>", "<|nl|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

_OPEN = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_MESSAGE = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)

FORMATTED = "formatted string, loss_spans array<struct<begin: bigint, end: bigint>>"


def escape(text: str) -> str:
    """No control string can be spelled in the result: each ``<|`` gets a backslash,
    and one more where the text has backslashes there already."""
    return _OPEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


class Conversation:
    """The messages of one conversation while its events arrive in order.

    ``start`` opens a message with a role, ``delta`` adds text to it, ``edit``
    replaces its text, and ``regenerate`` drops the text so that new deltas follow.
    Messages stand in the order in which they were opened; an event for a message
    that was never opened opens it.
    """

    def __init__(self):
        self.messages: dict[object, list] = {}

    def apply(self, message: object, kind: str | None, role: str | None, text: str | None) -> None:
        held = self.messages.setdefault(message, ["", []])
        if role is not None:
            held[0] = role
        if kind in ("edit", "regenerate"):
            held[1].clear()
        if text:
            held[1].append(text)

    def render(self) -> tuple[str, list[dict]]:
        """The formatted text and the spans that count for the loss, in code points."""
        out, spans, at = [], [], 0
        for role, parts in self.messages.values():
            head = f"{TURN}{escape(role).replace(chr(10), BREAK)}\n"
            body = escape("".join(parts))
            if role == TRAINED_ROLE:
                spans.append({"begin": at + len(head), "end": at + len(head) + len(body)})
            out += (head, body, END, "\n")
            at += len(head) + len(body) + len(END) + 1
        return "".join(out), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = _MESSAGE.findall(formatted)
    return [(unescape(role.replace(BREAK, "\n")), unescape(text)) for role, text in turns]


def format_conversations(events: DataFrame, key: str = "conv_id") -> DataFrame:
    """Fold an event log (``key``, ``seq``, ``message``, ``kind``, ``role``, ``text``)
    into one formatted training example per conversation.

    The log is partitioned by conversation and sorted by sequence number, and each
    task folds its events as they stream by, holding the conversation at hand only:
    that one must fit in memory, since its example is a single value.  Null texts
    add nothing; a repeated sequence number applies in order of message, kind and
    text; null keys form one conversation; an empty log gives an empty table.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []
        current, talk = None, None
        for batch in batches:
            for conv, *event in zip(*(c.to_pylist() for c in batch.columns)):
                if talk is None or conv != current:
                    if talk is not None:
                        kept.append((current, *talk.render()))
                    current, talk = conv, Conversation()
                talk.apply(*event)
            yield rows(kept, batch.schema.field(0))
            kept = []
        if talk is not None:
            yield rows([(current, *talk.render())], batch.schema.field(0))

    def rows(kept: list[tuple], first: pa.Field) -> pa.RecordBatch:
        span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        kinds = [first.type, pa.string(), span]
        columns = [pa.array([r[i] for r in kept], kind) for i, kind in enumerate(kinds)]
        return pa.RecordBatch.from_arrays(columns, [first.name, "formatted", "loss_spans"])

    kind = events.schema[key].dataType.simpleString()
    ordered = events.repartition(key).sortWithinPartitions(key, "seq", "message", "kind", "text")
    return ordered.select(key, "message", "kind", "role", "text").mapInArrow(fold, f"`{key}` {kind}, {FORMATTED}")


def describe_formatted(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, all read back from the formatted text.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` the texts
    under the loss mask with their escapes undone.
    """
    import hashlib

    schema = "n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string"

    @F.arrow_udf(f"struct<{schema}>")
    def describe(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, masks in zip(texts.to_pylist(), spans.to_pylist()):
            turns = read_back(text)
            said = "".join(f"{role}\n{body}\n" for role, body in turns)
            loss = "".join(unescape(text[m["begin"] : m["end"]]) for m in masks)
            rows.append((len(turns), _sha(said), len(loss), _sha(loss)))
        kinds = [pa.int64(), pa.string()] * 2
        columns = [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]
        return pa.StructArray.from_arrays(columns, ["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    def _sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    own = [c for c in formatted.columns if c not in ("formatted", "loss_spans")]
    read = formatted.withColumn("_d", describe("formatted", "loss_spans"))
    return read.select(*own, "_d.*", F.length("formatted").cast("long").alias("formatted_chars"))
