"""Conversations as training text, with attachments and a loss mask."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Control strings begin with <| and end with |>.
TURN, END = "<|{}|>", "<|end|>"

#: What a turn's content may consist of: text, image, audio or document parts.
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
SEGMENT = ("conv_id long, turn long, segment string, loss_start long, loss_end long, "
           "attachments array<struct<kind:string,ref:string,tokens:long>>, attachment_tokens long")


def escape(text: str) -> str:
    """Text in which no control string begins or ends: a backslash more goes
    between the two characters, however many there are."""
    return re.sub(r"\|(\\*)>", r"|\\\1>", re.sub(r"<(\\*)\|", r"<\\\1|", text))


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", re.sub(r"\|\\(\\*)>", r"|\1>", text))


class Flattened:
    """Visits a turn's parts in order and turns them into text with placeholders."""

    def __init__(self) -> None:
        self.text: list[str] = []
        self.said: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}", self.visit_other)(part)

    def finished(self) -> str:
        """The turn's text so far. Neighbouring texts are escaped as one, for a
        control string may begin in one and end in another."""
        self.text.append(escape("".join(self.said)))
        self.said = []
        return "".join(self.text)

    def attach(self, part: dict, tokens: float) -> None:
        self.finished()
        self.text.append(f"<|{part['kind']}:{len(self.attachments)}|>")
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "tokens": math.ceil(tokens)})

    def visit_text(self, part: dict) -> None:
        self.said.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        """One token for each started tile of 28 by 28 pixels."""
        self.attach(part, math.ceil((part["width"] or 0) / 28) * math.ceil((part["height"] or 0) / 28))

    def visit_audio(self, part: dict) -> None:
        """25 tokens a second; none for a length that is no finite number."""
        seconds = part["seconds"] or 0
        self.attach(part, 25 * seconds if math.isfinite(seconds) else 0)

    def visit_document(self, part: dict) -> None:
        """512 tokens a page."""
        self.attach(part, 512 * (part["pages"] or 0))

    def visit_other(self, part: dict) -> None:
        """A part of no known kind keeps its text, if it has any."""
        self.visit_text(part)


def formatted(turns: DataFrame, content: str = "text", learned_role: str = "assistant") -> DataFrame:
    """Format each turn; a conversation is its segments in the order of turn.

    ``turns`` has conv_id, turn, role and ``content``, a string or an array of
    parts. Returns conv_id, turn, segment (role, content and end between control
    strings; these are escaped in all text), loss_start and loss_end (the part of
    the segment, in characters, that training learns: the learned role's whole
    content, else nothing), attachments (in the order of their placeholders) and
    attachment_tokens (what placeholders expand to). A null role, text or part is
    empty. Rows that repeat give repeated segments. Other columns are not read.
    """
    parts = F.col(content)
    if turns.schema[content].dataType.typeName() != "array":
        empty = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
        parts = F.array(F.struct(F.lit("text").alias("kind"), parts.cast("string").alias("text"),
                                 *(F.lit(None).cast(t).alias(c) for c, t in empty.items())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv, turn, role, parts in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "parts"))):
                flat = Flattened()
                for part in parts or []:
                    if part is not None:
                        flat.visit(part | {"kind": part["kind"] or "text"})
                head, body = TURN.format(escape(role or "")), flat.finished()
                learned = len(body) if role == learned_role else 0
                out.append({"conv_id": conv, "turn": turn, "segment": head + body + END, "loss_start": len(head), "loss_end": len(head) + learned,
                            "attachments": flat.attachments, "attachment_tokens": sum(a["tokens"] for a in flat.attachments)})
            kinds = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("segment", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64()),
                               ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))),
                               ("attachment_tokens", pa.int64())])
            yield pa.RecordBatch.from_pylist(out, schema=kinds)

    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                        parts.cast(f"array<{PART}>").alias("parts")).mapInArrow(run, SEGMENT)


def turns_of(pieces: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Roles and texts read back from a formatted conversation, cut anywhere."""
    rest = ""
    for piece in pieces:
        *done, rest = (rest + piece).split(END)
        for turn in done:
            role, text = turn.removeprefix("<|").split("|>", 1)
            yield unescape(role), unescape(text)


def digests(segments: DataFrame) -> DataFrame:
    """What formatted conversations say, read back from their segments.

    Returns for each conversation conv_id, n_turns, turns_sha256 (of role, line
    break, text and line break of each turn), loss_chars and loss_sha256 (of all
    text to be learned) and formatted_chars. Segments stream by, so that a
    conversation of any length needs the memory of one turn.
    """
    kinds = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, some = None, False
        for batch in batches:
            done = []
            for conv, segment, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segment", "loss_start", "loss_end"))):
                if not some or conv != now[0]:
                    if some:
                        done.append(now)
                    now, some = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0], True
                for role, text in turns_of([segment]):
                    now[1] += 1
                    now[2].update(f"{role}\n{text}\n".encode())
                learned = unescape(segment[start:end])
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += len(segment)
            yield rows(done)
        if some:
            yield rows([now])

    def rows(done: list[list]) -> pa.RecordBatch:
        columns = list(zip(*((c, n, t.hexdigest(), m, s.hexdigest(), f) for c, n, t, m, s, f in done))) or [()] * 6
        types = [pa.string() if "sha256" in c else pa.int64() for c in kinds.split(", ")]
        return pa.record_batch([pa.array(x, t) for x, t in zip(columns, types)], [c.split()[0] for c in kinds.split(", ")])

    return segments.select("conv_id", "turn", "segment", "loss_start", "loss_end").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "segment").mapInArrow(run, kinds)
