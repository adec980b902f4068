"""Chat formatting: conversations with texts, images, audio and documents as training text.

A visitor walks over the typed parts of a turn and writes them in order. Texts
are escaped, so whatever they say cannot open or close a turn. Each attachment
leaves a placeholder, a reference and the number of tokens that a model puts in
the placeholder's stead. Turns are formatted one by one, so a conversation may
be of any length.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.common import partitions

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: A part is text, image, audio or document; the sizes that do not apply to it are null.
PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
FORMATTED = ("conv_id long, turn long, formatted string, loss array<struct<start: long, stop: long>>, "
             "attachments array<struct<kind: string, ref: string, start: long, tokens: long>>")
PLACEHOLDER = re.compile(r"<\|(?:image|audio|document)\|>")


@dataclass(frozen=True)
class Expansion:
    """How many tokens a model spends on attachments; an unknown size counts as the smallest."""

    patch: int = 28
    per_second: int = 25
    per_page: int = 256


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more where some stand there already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class TurnWriter:
    """Visits the parts of one turn; what it wrote is in ``out``, ``loss`` and ``attachments``."""

    def __init__(self, role: str, expansion: Expansion) -> None:
        self.learned, self.expansion, self.waiting = role == "assistant", expansion, []
        self.out, self.loss, self.attachments = [START, escape(role), BODY], [], []
        self.length = sum(map(len, self.out))

    def write(self, piece: str) -> None:
        self.out.append(piece)
        self.length += len(piece)

    def visit(self, part: dict) -> None:
        {"image": self.image, "audio": self.audio, "document": self.document}.get(part["kind"], self.text)(part)

    def text(self, part: dict) -> None:
        self.waiting.append(part["text"] or "")

    def image(self, part: dict) -> None:
        across, down = (max(1, math.ceil((part[k] or 0) / self.expansion.patch)) for k in ("width", "height"))
        self.attach(part, across * down)

    def audio(self, part: dict) -> None:
        self.attach(part, max(1, math.ceil((part["seconds"] or 0) * self.expansion.per_second)))

    def document(self, part: dict) -> None:
        self.attach(part, max(1, part["pages"] or 0) * self.expansion.per_page)

    def attach(self, part: dict, tokens: int) -> None:
        self.flush()
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "start": self.length, "tokens": tokens})
        self.write(f"<|{part['kind']}|>")

    def flush(self) -> None:
        """Write neighbouring texts as one, so that no control string arises where they meet."""
        text, self.waiting = escape("".join(self.waiting)), []
        if text and self.learned:
            self.loss.append({"start": self.length, "stop": self.length + len(text)})
        self.write(text)

    def finish(self) -> str:
        self.flush()
        self.write(END)
        return "".join(self.out)


def text_parts(text: str = "text") -> Column:
    """Plain text as the only part of its turn."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.col(text).alias("text")).cast("struct<kind: string, text: string>")) \
        .alias("parts")


def format_turns(messages: DataFrame, expansion: Expansion = Expansion()) -> DataFrame:
    """The columns ``FORMATTED`` for every turn of ``messages`` (conv_id, turn, role, parts).

    ``parts`` is an array of ``PART`` structs, of which only ``kind`` is required.
    ``loss`` holds the spans of ``formatted`` that a model learns from: the
    assistant's texts, without placeholders. A null role or text counts as
    empty, null parts as none, and a part of an unknown kind as text. Repeated
    rows are formatted each, and further columns are left out.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()),
                        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                        ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()),
                                                            ("start", pa.int64()), ("tokens", pa.int64())])))])
    sizes = dict.fromkeys(("kind", "text", "ref", "width", "height", "seconds", "pages"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            done = []
            for role, parts in zip(b["role"].to_pylist(), b["parts"].to_pylist(), strict=True):
                writer = TurnWriter(role or "", expansion)
                for part in parts or ():
                    writer.visit(sizes | (part or {}))
                done.append((writer.finish(), writer.loss, writer.attachments))
            columns = zip(*done, strict=True) if done else ((), (), ())
            yield pa.RecordBatch.from_arrays([b["conv_id"], b["turn"], *map(pa.array, columns, schema.types[2:])], schema=schema)

    return messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "parts").mapInArrow(rows, FORMATTED)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, attachments left out."""
    role, _, body = formatted.removeprefix(START).removesuffix(END).partition(BODY)
    return unescape(role), "".join(map(unescape, PLACEHOLDER.split(body)))


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation with digests of what its formatted turns say.

    ``turns_sha256`` covers role and text of every turn, each followed by a
    line end, ``loss_sha256`` the text under the loss mask. Turns come in
    order, null turns first and equal ones by their text. They pass one by
    one, so a task never holds a whole conversation.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [x.split()[0] for x in schema.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for b in batches:
            done = []
            for conv, text, loss in zip(b["conv_id"].to_pylist(), b["formatted"].to_pylist(), b["loss"].to_pylist(), strict=True):
                if now is None or now[0] != conv:
                    done += [now] if now else []
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                now[1] += 1
                now[2].update("{}\n{}\n".format(*read_turn(text)).encode())
                for span in loss:
                    learned = unescape(text[span["start"]:span["stop"]])
                    now[3] += len(learned)
                    now[4].update(learned.encode())
                now[5] += len(text)
            yield batch(done)
        yield batch([now] if now else [])

    def batch(done: list) -> pa.RecordBatch:
        values = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in done]
        kinds = [pa.string() if "sha256" in n else pa.int64() for n in names]
        return pa.RecordBatch.from_arrays([pa.array([v[k] for v in values], kind) for k, kind in enumerate(kinds)], names)

    return formatted.select("conv_id", "turn", "formatted", "loss").repartition(partitions(formatted.sparkSession), "conv_id") \
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "formatted").mapInArrow(rows, schema)
