"""Conversations as training text, with a loss mask aligned to tokens.

A whole conversation is rendered as

    <|turn|>role<|text|>what was said<|end|>

for each turn, and encoded once with character offsets. The three marks are
tokens of their own, so no token lies across the edge of a text. The tokens of
an assistant's text are found by binary search: both the spans of the texts and
those of the tokens are sorted. Within roles and texts, a backslash is doubled
and one is put between < and |, so a text can't hold a mark, and `unescape`
gives back exactly what was said.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer
from tokenizers.processors import ByteLevel

from loanstar.llm.tokenizer import load_tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_CHUNK = 200


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@lru_cache(maxsize=2)
def chat_tokenizer(description: str) -> Tokenizer:
    """A byte-level tokenizer that has the three marks as tokens and keeps white space within offsets.

    Special tokens that it has already count as ordinary text.
    """
    tokenizer = Tokenizer.from_str(load_tokenizer(description).to_str())
    tokenizer.add_tokens([AddedToken(mark, normalized=False, special=False) for mark in (TURN, TEXT, END)])
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = ByteLevel(trim_offsets=False)
    return tokenizer


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and where the assistant's texts lie in it."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head = TURN + escape(turn["role"] or "") + TEXT
        said = escape(turn["text"] or "")
        if turn["role"] == "assistant":
            spans.append((at + len(head), at + len(head) + len(said)))
        parts += [head, said, END]
        at += len(head) + len(said) + len(END)
    return "".join(parts), spans


def mask_tokens(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """True for tokens inside a span; both lists are sorted."""
    starts = np.array([start for start, _ in offsets], np.int64)
    mask = np.zeros(len(starts) + 1, np.int64)
    for first, last in np.searchsorted(starts, np.array(spans, np.int64).reshape(-1, 2)):
        mask[first] += 1
        mask[last] -= 1
    return np.cumsum(mask[:-1]) > 0


def format_conversations(conversations: DataFrame, description: str) -> DataFrame:
    """One row for each conversation: conv_id, formatted, token_ids, loss_mask.

    `conversations` has conv_id, turn, role and text. Turns are put in order of
    turn, those that tie by role and text, nulls first; a repeated row is a turn
    of its own. A null role or text counts as empty, and rows with a null
    conv_id form one conversation. Other columns are left out.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    sent = conversations.sparkSession.sparkContext.broadcast(description)

    @F.arrow_udf("formatted string, token_ids array<int>, loss_mask array<boolean>")
    def formatted(batch: pa.Array) -> pa.Array:
        tokenizer = chat_tokenizer(sent.value)
        texts, ids, masks = [], [], []
        for start in range(0, len(batch), _CHUNK):
            rendered = [render(turns) for turns in batch.slice(start, _CHUNK).to_pylist()]
            encoded = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
            for (text, spans), own in zip(rendered, encoded):
                texts.append(text)
                ids.append(np.array(own.ids, np.int32))
                masks.append(mask_tokens(own.offsets, spans))
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.string()), pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
            names=["formatted", "token_ids", "loss_mask"],
        )

    grouped = conversations.groupBy("conv_id").agg(turns.alias("turns"))
    return grouped.select("conv_id", formatted("turns").alias("f")).select("conv_id", "f.*")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    turns = [part.removesuffix(END).partition(TEXT) for part in formatted.split(TURN)[1:]]
    return [(unescape(role), unescape(text)) for role, _, text in turns]


def loss_text(token_ids: list[int], loss_mask: list[bool], tokenizer: Tokenizer) -> str:
    """What the tokens under the mask say."""
    masked = np.asarray(token_ids)[np.asarray(loss_mask, bool)]
    return unescape(tokenizer.decode(masked.tolist(), skip_special_tokens=False))
