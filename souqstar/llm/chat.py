"""Format conversations as training texts, with a mask of what is learned.

A turn becomes ``### <role>``, a line end, its text, ``</turn>`` and a line end.
Where a text itself has ``###``, ``</turn>`` or a backslash, a backslash goes
before it, so the marks of turns stay unique and the text can be restored. The
mask lists the byte ranges of the assistant's texts.

Texts are assembled by columns: lengths of all segments of a batch give their
places by one running sum, and each column of segments is copied at once into a
buffer of the final size.

Turns are ordered by number, then role, then text. Null roles and texts count as
empty. Repeated rows are turns of their own. Rows with a null ``conv_id`` form
one conversation. A conversation is one row of the result, however long it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from souqstar.session import ship_package

LEARNED = "assistant"
# Turns assembled at once, if conversations are not longer.
ROWS = 2000

_MARKS = r"(\\|###|</turn>)"
_turns = re.compile(r"### (.*)\n((?:\\(?:\\|###|</turn>)|(?!</turn>)[^\\])*+)</turn>\n").finditer


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _MARKS, r"\\\1")


def unescape(text: str) -> str:
    return re.sub(r"\\" + _MARKS, r"\1", text)


def assemble(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """The strings of the first row, then of the second and so on, in one buffer.
    Also returns where each string begins, a row for a row, and the end."""
    sources = []
    for column in columns:
        column = column.cast(pa.large_string())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        sources.append((offsets, np.frombuffer(data or b"", np.uint8)))
    lengths = np.stack([np.diff(offsets) for offsets, _ in sources], 1)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    buffer = np.empty(starts[-1], np.uint8)
    for i, (offsets, data) in enumerate(sources):
        moved = np.repeat(starts[i : -1 : len(columns)] - offsets[:-1], lengths[:, i])
        buffer[moved + np.arange(offsets[0], offsets[-1])] = data[offsets[0] : offsets[-1]]
    return buffer, starts


def format_turns(table: pa.Table) -> pa.RecordBatch:
    """Whole conversations in order; ``table`` has ``conv_id``, ``role`` and ``text``."""
    ids, roles, texts = (table.column(name).combine_chunks() for name in ("conv_id", "role", "text"))
    runs = pc.run_end_encode(ids)
    ends = runs.run_ends.to_numpy()
    roles, texts = pc.fill_null(roles, ""), escape(pc.fill_null(texts, ""))
    # A role stands on one line.
    headers = pc.replace_substring(pc.replace_substring(roles, "\\", r"\\"), "\n", r"\n")
    segments = [pa.array(["### "] * len(ids)), headers, pa.array(["\n"] * len(ids)), texts, pa.array(["</turn>\n"] * len(ids))]
    buffer, starts = assemble(segments)
    offsets = starts[np.concatenate([[0], ends]) * len(segments)]
    formatted = pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(buffer))

    learned = pc.equal(roles, LEARNED).to_numpy(zero_copy_only=False)
    before = np.repeat(offsets[:-1], np.diff(ends, prepend=0))
    spans = np.stack([starts[3 : -1 : len(segments)] - before, starts[4 : -1 : len(segments)] - before], 1)[learned]
    counts = np.concatenate([[0], np.cumsum(learned)])[np.concatenate([[0], ends])]
    mask = pa.ListArray.from_arrays(pa.array(2 * counts, pa.int32()), pa.array(spans.ravel(), pa.int64()))
    return pa.RecordBatch.from_arrays([runs.values, formatted.cast(pa.string()), mask], ["conv_id", "formatted", "learned"])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive in order; the last conversation of a batch may go on in the next."""
    waiting = []
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS):
            waiting.append(whole.slice(start, ROWS))
            ids = waiting[-1].column("conv_id")
            last = pc.run_end_encode(ids).run_ends
            cut = last[-2].as_py() if len(last) > 1 else 0
            if cut or len(waiting) > 1 and waiting[-2].column("conv_id")[-1] != ids[0]:
                yield format_turns(pa.Table.from_batches([*waiting[:-1], waiting[-1].slice(0, cut)]))
                waiting = [waiting[-1].slice(cut)]
    if waiting:
        yield format_turns(pa.Table.from_batches(waiting))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``):
    ``conv_id``, ``formatted``, and ``learned``, the starts and ends in turn of the
    byte ranges to learn from."""
    ship_package(turns.sparkSession)
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(order).repartition("conv_id").sortWithinPartitions(order).select("conv_id", "role", "text")
    schema = T.StructType([rows.schema["conv_id"], *T.StructType.fromDDL("formatted string, learned array<long>")])
    return rows.mapInArrow(_format, schema)


def _role_mark(found: re.Match) -> str:
    return "\n" if found[1] == "n" else found[1]


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn."""
    return [(re.sub(r"\\(.)", _role_mark, turn[1]), unescape(turn[2])) for turn in _turns(formatted)]


def learned_text(formatted: str, learned: list[int]) -> str:
    data = formatted.encode()
    return "".join(unescape(data[start:end].decode()) for start, end in zip(learned[::2], learned[1::2]))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, formatted, learned in zip(*(column.to_pylist() for column in batch.columns)):
            turns, text = read_turns(formatted), learned_text(formatted, learned)
            every = "".join(f"{role}\n{said}\n" for role, said in turns)
            digests = [hashlib.sha256(x.encode()).hexdigest() for x in (every, text)]
            rows.append((conv_id, len(turns), digests[0], len(text), digests[1], len(formatted)))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [()] * 6, types)], names)


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, read the result back, and report what it holds: number and
    digest of the turns, length and digest of the text to learn from."""
    made = format_conversations(turns)
    outputs = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return made.mapInArrow(_digest, T.StructType([made.schema["conv_id"], *T.StructType.fromDDL(outputs)]))
