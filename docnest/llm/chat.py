"""Formatting conversations for training, and reading them back.

Turns are laid out by a template (see ``templates``). Texts may contain the very strings the
format uses as marks, so the signs that marks are made of are replaced by codes inside roles
and texts. Every mark in the output is then a real one, and the format can be undone without
loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docnest.llm.templates import compile_template

# A turn is "<|role|>", its text and "<|end|>".
TEMPLATE = (
    "{% for message in messages %}<|{{ message.role | escape }}|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|end|>{% endfor %}")
TURN = re.compile(r"<\|([^|]*)\|>([^<]*)<\|end\|>")
FORMATTED = "id {id_type}, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"


def escape(text: str) -> str:
    """``text`` with the signs that marks are made of replaced by codes."""
    return text.replace("%", "%25").replace("<", "%3C").replace("|", "%7C")


def unescape(text: str) -> str:
    return text.replace("%7C", "|").replace("%3C", "<").replace("%25", "%")


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns a formatted conversation was made from."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", template: str = TEMPLATE) -> DataFrame:
    """(id, formatted, loss_spans): one row per conversation, its turns in order.

    ``loss_spans`` lists the [start, end) characters written by generation blocks. NULL roles
    and texts count as empty. Turns with equal numbers follow by role, then text, and a NULL
    number comes first; repeated rows are repeated turns. Turns without a conversation id
    form a conversation of their own. Other columns are ignored.
    """
    render = compile_template(template, {"escape": escape})
    id_type = turns.schema[id_col].dataType.simpleString()
    text = {name: F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (role_col, text_col)}
    whole = (turns.select(F.col(id_col).alias("id"), F.struct(
        F.col(turn_col).alias("turn"), text[role_col].alias("role"), text[text_col].alias("text")).alias("message"))
        .groupBy("id").agg(F.array_sort(F.collect_list("message")).alias("messages")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                done = [render(messages=messages.as_py()) for messages in part.column(1)]
                spans = pa.array([[{"start": a, "end": b} for a, b in own] for _, own in done],
                                 pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
                yield pa.record_batch([part.column(0), pa.array([text for text, _ in done], pa.string()), spans],
                                      ["id", "formatted", "loss_spans"])

    return whole.mapInArrow(run, FORMATTED.format(id_type=id_type)).withColumnRenamed("id", id_col)


def conversation_digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Checksums of every conversation, taken from what its formatted text says.

    Returns ``id_col``, n_turns, turns_sha256 (role, newline, text, newline for each turn),
    loss_chars and loss_sha256 (the text under the loss mask, unescaped) and formatted_chars.
    """
    id_type = formatted.schema[id_col].dataType.simpleString()
    names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text = text.as_py()
                turns = read_back(text)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans.as_py())
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            if rows:
                yield pa.record_batch([batch.column(0), *map(pa.array, zip(*rows))], names)

    return (formatted.select(F.col(id_col).alias("id"), "formatted", "loss_spans").mapInArrow(
        run, f"id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
        .withColumnRenamed("id", id_col))
