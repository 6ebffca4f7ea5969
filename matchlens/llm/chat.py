"""Formatting conversations for training, with a loss mask aligned to tokens.

A conversation is rendered as one text, encoded once with the character
offsets of its tokens, and the sorted spans of the assistant's texts are
matched with the token spans by binary search.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from matchlens.llm.texts import small_batches
from matchlens.llm.tokens import tokenizer_file

CHAT_TOKENIZER = "byte_bpe_50k.json"

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
RENDERED_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

# Control strings all begin with "<|".  Inside a text one more backslash
# keeps the two characters apart, and reading back takes one away.
CONTROL, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    return CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]], speaker: str) -> tuple[str, np.ndarray]:
    """The formatted text of (role, text) turns, and where the speaker's texts lie in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == speaker and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def tokens_in_spans(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which token spans overlap one of the sorted spans."""
    if not len(spans):
        return np.zeros(len(offsets), bool)
    nearest = np.searchsorted(spans[:, 1], offsets[:, 0], "right")
    starts = np.append(spans[:, 0], np.iinfo(np.int64).max)
    return starts[nearest] < offsets[:, 1]


def format_conversations(
    messages: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    speaker: str = "assistant",
    turns_per_row: int = 1000,
    tokenizer: str | None = None,
) -> DataFrame:
    """One row per conversation: its formatted text, token ids and loss mask.

    Columns: the conversation's id, ``part``, ``formatted``, ``ids``,
    ``loss_mask`` (one flag per id, true within the speaker's texts) and
    ``loss_spans`` (the characters under the mask).  Turns follow the turn
    number, then role and text where numbers repeat; repeated rows are turns
    of their own.  Null roles and texts are empty; turns without a number
    come first.  An empty table gives no rows.

    A conversation whose turn numbers pass ``turns_per_row`` continues in
    further rows, numbered by ``part``, so that even an endless one is
    spread over tasks.  Tokens never cross a turn, so the parts joined are
    the same as the whole.
    """
    path = tokenizer or tokenizer_file(CHAT_TOKENIZER)
    small_batches(messages.sparkSession)
    part = F.coalesce(F.floor(F.col(turn) / turns_per_row), F.lit(-1)).cast("long")
    rows = (
        messages.select(
            F.col(conversation).alias("conversation"),
            part.alias("part"),
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        )
        .repartition("conversation", "part")
        .sortWithinPartitions("conversation", "part", "turn", "role", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Tokenizer.from_file(path)
        encoder.add_special_tokens([AddedToken(mark, special=True, normalized=False) for mark in (TURN, TEXT, END)])
        kind = None

        def formatted(key: tuple, turns: list[tuple[str, str]]) -> pa.RecordBatch:
            whole, spans = render(turns, speaker)
            encoded = encoder.encode(whole, add_special_tokens=False)
            offsets = np.array(encoded.offsets, np.int64).reshape(-1, 2)
            mask = tokens_in_spans(offsets, spans)
            under = offsets[mask]
            new = np.append(True, under[1:, 0] > np.maximum.accumulate(under[:, 1])[:-1]) if len(under) else np.zeros(0, bool)
            ends = np.append(np.flatnonzero(new)[1:] - 1, len(under) - 1) if len(under) else new
            lost = [{"start": a, "end": b} for a, b in zip(under[new, 0].tolist(), under[ends, 1].tolist())]
            return pa.record_batch(
                {
                    conversation: pa.array([key[0]], kind),
                    "part": pa.array([key[1]], pa.int64()),
                    "formatted": [whole],
                    "ids": pa.array([encoded.ids], pa.list_(pa.int32())),
                    "loss_mask": pa.array([mask.tolist()], pa.list_(pa.bool_())),
                    "loss_spans": pa.array([lost], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                }
            )

        key, turns = None, []
        for batch in batches:
            kind = batch.schema.field(0).type
            for *at, _, speaker_role, said in zip(*[c.to_pylist() for c in batch.columns]):
                if turns and tuple(at) != key:
                    yield formatted(key, turns)
                    turns = []
                key = tuple(at)
                turns.append((speaker_role, said))
        if turns:
            yield formatted(key, turns)

    return rows.mapInArrow(
        run,
        f"`{conversation}` {messages.schema[conversation].dataType.simpleString()}, part long, formatted string, "
        "ids array<int>, loss_mask array<boolean>, loss_spans array<struct<start:long,end:long>>",
    )


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per conversation, digests of its turns and of the text under the loss mask, read back from formatted rows.

    A digest follows the order of the turns, so each conversation's parts
    stream through one task, one part in memory at a time.
    """
    rows = formatted.select(conversation, "part", "formatted", "loss_spans").repartition(conversation).sortWithinPartitions(conversation, "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, state = None, None

        def ended() -> pa.RecordBatch:
            key, turns, all_turns, loss_chars, loss, chars = state
            return pa.record_batch(
                {
                    conversation: pa.array([key], kind),
                    "n_turns": [turns],
                    "turns_sha256": [all_turns.hexdigest()],
                    "loss_chars": [loss_chars],
                    "loss_sha256": [loss.hexdigest()],
                    "formatted_chars": [chars],
                }
            )

        for batch in batches:
            kind = batch.schema.field(0).type
            for key, _, whole, spans in zip(*[c.to_pylist() for c in batch.columns]):
                if state is None or key != state[0]:
                    if state is not None:
                        yield ended()
                    state = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in RENDERED_TURN.findall(whole):
                    state[1] += 1
                    state[2].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                for span in spans:
                    text = unescape(whole[span["start"] : span["end"]])
                    state[3] += len(text)
                    state[4].update(text.encode())
                state[5] += len(whole)
        if state is not None:
            yield ended()

    return rows.mapInArrow(
        run,
        f"`{conversation}` {formatted.schema[conversation].dataType.simpleString()}, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long",
    )
