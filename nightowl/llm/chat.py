"""Conversations as training text, and back.

The default template writes ``<turn ROLE>TEXT</turn>`` for each turn. Roles and
texts are escaped, so nothing inside them can pass for a turn's mark, and
``read_turns`` recovers them exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightowl.llm.templates import compile_template, unescape

TURN_TEMPLATE = (
    "{% for m in messages %}<turn {{ m.role | escape }}>"
    '{% if m.role == "assistant" %}{% generation %}{{ m.text | escape }}{% endgeneration %}'
    "{% else %}{{ m.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
_INSIDE = r"((?:[^\\<>]|\\.)*)"
_TURN = re.compile(rf"<turn {_INSIDE}>{_INSIDE}</turn>\n", re.S)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def format_conversations(turns: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """``conv_id, formatted, loss_spans``: one row per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; the template sees
    them as ``messages``, ordered by turn (null first), then role and text.
    Repeated rows are repeated turns; null roles and texts are empty; a null
    ``conv_id`` is a conversation too. ``loss_spans`` are the generated parts as
    code points ``start`` to ``stop`` of ``formatted``. A conversation becomes one
    value, so its text must fit one.
    """
    compile_template(template)  # an error shows here, not in a task
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("messages"))
    id_type = turns.select("conv_id").schema[0].dataType.simpleString()

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template)
        for batch in batches:
            found = [write({"messages": m}) for m in batch.column("messages").to_pylist()]
            spans = [[{"start": a, "stop": b} for a, b in own] for _, own in found]
            arrays = [batch.column("conv_id"), pa.array([t for t, _ in found], pa.string()), pa.array(spans, _SPANS)]
            yield pa.RecordBatch.from_arrays(arrays, names=["conv_id", "formatted", "loss_spans"])

    return grouped.mapInArrow(render, f"conv_id {id_type}, formatted string, loss_spans array<struct<start:bigint,stop:bigint>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """``(role, text)`` of every turn that the default template wrote."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def read_back(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns, loss_text, formatted_chars`` from formatted conversations:
    the turns as given, and the text under the loss spans, unescaped and joined."""
    id_type = conversations.select("conv_id").schema[0].dataType.simpleString()
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            turns = [[{"role": r, "text": t} for r, t in read_turns(text)] for text in texts]
            losses = ["".join(unescape(text[s["start"] : s["stop"]]) for s in spans) for text, spans in zip(texts, batch.column("loss_spans").to_pylist())]
            arrays = [batch.column("conv_id"), pa.array(turns, turn), pa.array(losses, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["conv_id", "turns", "loss_text", "formatted_chars"])

    schema = f"conv_id {id_type}, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars bigint"
    return conversations.mapInArrow(read, schema)
