"""Chat formatting: conversations as training texts, with the turns' places found from outside.

A template is any function from a list of turns to a text.  It is treated as a black box: successive
prefixes of a conversation are rendered, and what a prefix adds to the one before is its last turn's
span.  A template that changes what it rendered before (say, by dropping earlier reasoning) shows up
as a prefix that doesn't continue the previous one; such a conversation is marked and gets no loss
mask, since the spans located so far no longer hold.

Where a turn's text lies within its span is found by rendering the turn once more with a probe in its
place.  The loss mask covers the assistant's texts and nothing between them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

Turn = tuple[str, str]
START, END = "<|im_start|>", "<|im_end|>"
#: Strings that this or other common templates give a meaning; inside texts they are broken up.
CONTROL = re.compile(r"\\|<\|(?=im_start\|>|im_end\|>|endoftext\|>)|\[(?=/?INST\])|<(?=/?s>|</?SYS>>|/?SYS>)")
MARKED = re.compile(r"<\|im_start\|>((?:\\.|[^\\\n])*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
PROBE = "\x00probe\x00"
NEWLINE, ESCAPED_NEWLINE = "\n", "\\\n"
#: Turns rendered before the prefix is cut to its last turn, if the template is seen not to need more.
WINDOW = 64


def escape(text: str) -> str:
    """``text`` without control strings: a backslash follows their first character, and backslashes are doubled."""
    return CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"(\\)\\|\\", lambda m: m[1] or "", text)


def chat_template(turns: list[Turn]) -> str:
    """Each turn between start and end marks, its role on the first line."""
    return "".join(f"{START}{escape(role).replace(NEWLINE, ESCAPED_NEWLINE)}{NEWLINE}{escape(text)}{END}{NEWLINE}" for role, text in turns)


def by_prefixes(turns: list[Turn], template: Callable[[list[Turn]], str], window: int) -> tuple[str, list[tuple[int, int]]] | None:
    """The joined pieces that each turn adds, and the places of the assistant's texts; None if a turn changes what was there.

    A prefix that reaches ``window`` turns is cut to its last one if the template is seen not to need more.
    """
    prefix: list[Turn] = []
    before = template(prefix)
    pieces, places, at = [before], [], len(before)
    for role, text in turns:
        prefix.append((role, text))
        now = template(prefix)
        if not now.startswith(before):
            return None
        piece = now[len(before) :]
        if role == "assistant":
            probed = template([*prefix[:-1], (role, PROBE)])[len(before) :]
            head, found, tail = probed.partition(PROBE)
            if found:
                places.append((at + len(head), at + len(piece) - len(tail)))
        pieces.append(piece)
        at += len(piece)
        before = now
        if len(prefix) >= window and template(prefix[-2:]) == template(prefix[-2:-1]) + piece:
            prefix = prefix[-1:]
            before = template(prefix)
    return "".join(pieces), places


def render(turns: list[Turn], template: Callable[[list[Turn]], str]) -> tuple[str, list[tuple[int, int]], bool]:
    """The formatted conversation, the places of the assistant's texts in it, and whether the template rewrote history.

    Where cut prefixes don't add up to the whole conversation, whole prefixes decide.
    """
    whole = template(turns)
    for window in (WINDOW, len(turns) + 1):
        found = by_prefixes(turns, template, window)
        if found and found[0] == whole:
            return whole, found[1], False
    return whole, [], True


def format_conversations(rows: DataFrame, template: Callable[[list[Turn]], str] = chat_template) -> DataFrame:
    """One training text per conversation: conv_id, formatted, loss (start and end of each assistant text) and rewritten.

    ``rows`` has conv_id, turn, role and text.  Turns are ordered by turn, then role and text; null
    roles and texts count as empty, repeated rows as turns of their own, and rows with a null conv_id
    as one conversation.  Positions are in characters, ends exclusive.  A conversation is one row of
    the result, so its turns pass through one task, a row at a time.
    """
    turns = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    id_type = rows.schema["conv_id"].dataType.simpleString()

    def format_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        said = chain.from_iterable(zip(*(b.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True) for b in batches)
        done, size = [], 0
        for conv_id, own in groupby(said, key=lambda row: row[0]):
            text, places, rewritten = render([(role, text) for _, role, text in own], template)
            done.append({"conv_id": conv_id, "formatted": text, "loss": [{"start": a, "end": b} for a, b in places], "rewritten": rewritten})
            size += len(text)
            if size > 1 << 22:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
                done, size = [], 0
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=schema)

    place = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    kind = to_arrow_type(rows.schema["conv_id"].dataType)
    schema = pa.schema([("conv_id", kind), ("formatted", pa.string()), ("loss", pa.list_(place)), ("rewritten", pa.bool_())])
    return ordered.mapInArrow(format_all, f"conv_id {id_type}, formatted string, loss array<struct<start:int,end:int>>, rewritten boolean")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read texts of :func:`chat_template` back: conv_id, turns (role and text), loss_text and formatted_chars."""
    id_type = formatted.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, masked = [], []
            for text, places in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist(), strict=True):
                turns.append([{"role": unescape(role), "text": unescape(said)} for role, said in MARKED.findall(text)])
                masked.append("".join(unescape(text[p["start"] : p["end"]]) for p in places))
            said = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            chars = pa.compute.utf8_length(batch.column("formatted")).cast(pa.int64())
            columns = [batch.column("conv_id"), pa.array(turns, said), pa.array(masked, pa.string()), chars]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turns", "loss_text", "formatted_chars"])

    output = f"conv_id {id_type}, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(read, output)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation holds, as read back: counts and digests of its turns and loss mask."""
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit(NEWLINE), t["text"], F.lit(NEWLINE)))
    return read_conversations(formatted).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
