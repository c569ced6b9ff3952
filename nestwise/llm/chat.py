"""Formats conversations as marked-up text with a loss mask over the assistant's words.

Each turn becomes ``<turn role>`` newline, its text, ``</turn>`` newline.  The
characters ``\\``, ``<`` and ``>`` inside roles and texts are escaped with a
backslash, so no text can imitate a mark, and ``parse_chat`` restores every turn.

The assembly is columnar: for a whole batch of turns, numpy computes segment
lengths, their running offsets and the place of every byte, then copies headers,
texts and footers into one preallocated buffer that Arrow uses as it is.

Turns stream through sorted partitions.  A conversation is one row unless its
texts pass ``part_bytes``; then it continues in numbered parts, so that neither a
row nor a task's memory grows with the length of a conversation.  All its turns
pass through one task, though, which takes longer for a longer conversation.

Defined results: null roles and texts are empty; turns are ordered by turn (null
first), then role and text, and repeated rows stay turns of their own; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOOTER = b"</turn>\n"
BLOCK_BYTES = 256 << 10  # of texts assembled at once; small index arrays stay in cache
ESCAPED = np.zeros(256, bool)
ESCAPED[list(b"\\<>")] = True
TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*+)>\n((?:[^\\<>]|\\.)*+)</turn>\n", re.DOTALL)
CHAT = "conv_id long, part int, text string, loss array<struct<start:long,end:long>>"


def escape(text: str) -> str:
    return re.sub(r"([\\<>])", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse_chat(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    return [(unescape(role), unescape(body)) for role, body in TURN.findall(text)]


def string_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of an Arrow string array without nulls."""
    values = values.cast(pa.large_string())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Consecutive places from each start, one after the other: the scatter indices of many segments."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def assemble(conversation: np.ndarray, roles: pa.Array, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """(formatted texts, loss spans in code points), one of each for every run of equal ``conversation`` numbers."""
    names = roles.dictionary_encode()
    heads = pa.array([f"<turn {escape(r)}>\n" for r in names.dictionary.to_pylist()], pa.string())
    which = names.indices.to_numpy()
    head_at, head_bytes = string_bytes(heads)
    text_at, text_bytes = string_bytes(texts)

    marked = ESCAPED[text_bytes]
    marks = np.concatenate([[0], np.cumsum(marked)])
    head_len = np.diff(head_at)[which]
    body_len = np.diff(text_at) + np.diff(marks[text_at])
    ends = np.cumsum(head_len + body_len + len(FOOTER))
    starts = ends - head_len - body_len - len(FOOTER)
    bodies = starts + head_len

    buffer = np.full(ends[-1], ord("\\"), np.uint8)  # what stays unwritten are the escapes
    buffer[spread(starts, head_len)] = head_bytes[spread(head_at[:-1][which], head_len)]
    buffer[spread(ends - len(FOOTER), np.full(len(ends), len(FOOTER)))] = np.tile(np.frombuffer(FOOTER, np.uint8), len(ends))
    shift = np.repeat(bodies - text_at[:-1] - marks[text_at[:-1]], np.diff(text_at))
    buffer[np.arange(len(text_bytes)) + marks[1:] + shift] = text_bytes

    first = np.flatnonzero(np.concatenate([[True], conversation[1:] != conversation[:-1]]))
    cuts = np.concatenate([starts[first], ends[-1:]])
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(buffer))
    points = np.concatenate([[0], np.cumsum((buffer & 0xC0) != 0x80)])
    base = np.repeat(points[starts[first]], np.diff(np.append(first, len(starts))))
    learnt = np.array([r == "assistant" for r in names.dictionary.to_pylist()], bool)[which]
    spans = pa.StructArray.from_arrays(
        [pa.array((points[bodies] - base)[learnt]), pa.array((points[bodies + body_len] - base)[learnt])], ["start", "end"])
    offsets = np.concatenate([[0], np.cumsum(learnt)])[np.append(first, len(starts))]
    return formatted.cast(pa.string()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)


def format_chats(turns: DataFrame, part_bytes: int = 8 << 20) -> DataFrame:
    """conv_id, part (from 0), text, loss: the formatted conversations and their loss spans in code points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = None, 0
        held: list[pa.RecordBatch] = []

        def flush(table: pa.Table) -> pa.RecordBatch:
            nonlocal last, part
            table = table.combine_chunks()
            ids = table["conv_id"].to_pylist()
            run_no = np.cumsum([0, *(a != b for a, b in zip(ids, ids[1:]))])
            texts, loss = assemble(run_no, table["role"].chunk(0), table["text"].chunk(0))
            firsts = [ids[i] for i in np.flatnonzero(np.diff(run_no, prepend=-1))]
            parts = [0] * len(firsts)
            parts[0] = part + 1 if last == (firsts[0],) else 0
            last, part = (firsts[-1],), parts[-1]
            return pa.RecordBatch.from_arrays(
                [pa.array(firsts, pa.int64()), pa.array(parts, pa.int32()), texts, loss], ["conv_id", "part", "text", "loss"])

        for rows in (batch.slice(at, 250) for batch in batches for at in range(0, batch.num_rows, 250)):
            held.append(rows)
            size = sum(b.column("text").nbytes for b in held)
            if size < BLOCK_BYTES:
                continue
            table = pa.Table.from_batches(held)
            ids = table["conv_id"].to_pylist()
            open_rows = next((n for n, i in enumerate(reversed(ids)) if i != ids[-1]), len(ids))  # these may go on
            if open_rows < len(ids):
                yield flush(table.slice(0, len(ids) - open_rows))
                held = table.slice(len(ids) - open_rows).to_batches()
            elif size >= part_bytes:
                yield flush(table)
                held = []
        if held:
            yield flush(pa.Table.from_batches(held))

    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(run, CHAT))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all turns and reads them back: one row of counts and digests for each conversation.

    Parts of a conversation pass in order through one running digest, so memory
    does not grow with its length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or row["part"] == 0:
                    if current:
                        done.append(current.row())
                    current = Digest(row["conv_id"])
                current.add(row["text"], row["loss"])
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in current.row()], names)

    return format_chats(turns).mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                               "loss_sha256 string, formatted_chars long")


class Digest:
    """Running counts and digests of one conversation, read from its formatted parts."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.learnt, self.length = conv_id, 0, 0, 0
        self.all_turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, loss: list[dict]) -> None:
        for role, body in parse_chat(text):
            self.turns += 1
            self.all_turns.update(f"{role}\n{body}\n".encode())
        for span in loss:
            body = unescape(text[span["start"]:span["end"]])
            self.learnt += len(body)
            self.loss.update(body.encode())
        self.length += len(text)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all_turns.hexdigest(), self.learnt, self.loss.hexdigest(), self.length
