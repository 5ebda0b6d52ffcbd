"""Chat formatting: render conversations through a template and locate every turn in the output.

A template is a black box: a function from turns to text.  It is called on each
conversation with one turn more at a time.  Where two consecutive outputs part
is where the new turn begins; if they part before the end of the earlier output,
the template has rewritten its history.  Two more calls, with made-up texts that
differ in their only letter, show where in the turn its own text stands, so that
a loss mask covers exactly the texts to learn from.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]


@dataclass(frozen=True)
class Template:
    """``render`` turns (role, text) into one text.

    ``lookback`` is how many earlier turns the rendering of a turn depends on;
    None means all, at a cost that grows with the square of a conversation's length.
    """

    render: Callable[[Turns], str]
    lookback: int | None = None


def escape(text: str) -> str:
    """Make sure that no text holds a turn mark: ``<turn`` and ``</turn`` get one more backslash after the ``<``."""
    return re.sub(r"<(\\*/?turn)", r"<\\\1", text) if "<" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*/?turn)", r"<\1", text)


@lru_cache(maxsize=256)
def _encoded(role: str) -> str:
    return quote(role, safe=" ")


def render_marked(turns: Turns) -> str:
    """Each turn between ``<turn role>`` and ``</turn>``; roles are percent-encoded, texts escaped."""
    return "".join(f"<turn {_encoded(role)}>\n{escape(text)}\n</turn>\n" for role, text in turns)


def read_marked(formatted: str) -> Turns:
    """The turns that :func:`render_marked` was given."""
    return [(unquote(role), unescape(text)) for role, text in re.findall(r"<turn ([^>]*)>\n(.*?)\n</turn>\n", formatted, re.DOTALL)]


MARKED = Template(render_marked)
NAMES = ["position", "role", "piece", "start", "rewritten", "text_start", "text_end", "in_loss"]


def _shared(a: str, b: str) -> int:
    """Length of the common beginning, by bisection over slices."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def locate_turn(render: Callable[[Turns], str], before: Turns, role: str, text: str, old: str | None = None) -> tuple[str, int, int | None, int | None]:
    """What a turn adds to the output of the turns before it.

    Returns the added piece, how many characters at the end of the earlier output
    it replaces, and where the turn's own text begins and ends in the piece (None
    if the template leaves the text out, or writes it more than once).  ``old`` is
    the earlier output, rendered here if not given; with an empty one, the piece
    holds whatever the template writes before all turns.
    """
    old = render(before) if old is None else old
    new, a, b = (render([*before, (role, said)]) for said in (text, "a", "b"))
    at = _shared(a, b)
    rest = a[at + 1:]
    found = at < len(a) and rest == b[at + 1:] and new[:at] == a[:at] and new.endswith(rest) and len(new) >= at + len(rest)
    start = len(old) if new.startswith(old) else _shared(old, new)
    if not found:
        return new[start:], len(old) - start, None, None
    start = min(start, at)
    return new[start:], len(old) - start, at - start, len(new) - len(rest) - start


def format_conversations(turns: DataFrame, template: Template = MARKED, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Render conversations, given as rows ``conv_id``, ``turn``, ``role``, ``text``.

    Returns a row per turn: ``conv_id``, ``position`` (from 0), ``role``,
    ``piece`` (what the turn adds to the conversation's output), ``start`` (where
    the piece begins in it), ``rewritten`` (characters of the earlier output that
    the piece replaces; over 0 where the template rewrites history), ``text_start``
    and ``text_end`` (the turn's own text within the piece) and ``in_loss`` (the
    role is one of ``learn``).  Without rewriting, the pieces of a conversation
    joined in order are its output.

    A conversation is read turn by turn in one task, which keeps no more than the
    turns the template looks back on; its rows follow each other in order.  Equal
    turn numbers are ordered by role and text, and repeated rows are turns of
    their own.  A null text or role is an empty one, and rows with a null
    ``conv_id`` form one conversation.
    """
    source = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    id_type = source.schema["conv_id"].dataType.simpleString()
    ordered = source.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, before, position, end, output = None, [], 0, 0, ""
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if conv_id != current:
                    current, before, position, end, output = conv_id, [], 0, 0, ""
                piece, rewritten, text_start, text_end = locate_turn(template.render, before, role, text, output)
                rows.append((position, role, piece, end - rewritten, rewritten, text_start, text_end, role in learn))
                position, end = position + 1, end - rewritten + len(piece)
                before.append((role, text))
                if template.lookback is None:
                    output = output[:len(output) - rewritten] + piece
                else:
                    output = None
                    del before[:len(before) - template.lookback]
            if rows:
                types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
                made = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=["conv_id", *NAMES])

    return ordered.mapInArrow(run, f"conv_id {id_type}, position long, role string, piece string, start long, rewritten long, text_start long, text_end long, in_loss boolean")


def formatting_report(turns: DataFrame) -> DataFrame:
    """Format conversations with turn marks, read the output back and sum it up by conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role and text of each
    turn, a line feed after each), ``loss_chars`` and ``loss_sha256`` (of all text
    under the loss mask, unescaped) and ``formatted_chars``.  Digests are fed
    piece by piece.
    """
    formatted = format_conversations(turns).select("conv_id", "position", "piece", "text_start", "text_end", "in_loss")
    id_type = formatted.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        state = None

        def closed():
            conv_id, n, every, chars, learned, total = state
            row = [conv_id, n, every.hexdigest(), chars, learned.hexdigest(), total]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

        for batch in batches:
            schema = schema or pa.schema([("conv_id", batch.schema.field(0).type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                          ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
            for conv_id, position, piece, begin, end, in_loss in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if position == 0:
                    if state:
                        yield closed()
                    state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_marked(piece):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                if in_loss:
                    learned = unescape(piece[begin:end])
                    state[3] += len(learned)
                    state[4].update(learned.encode("utf-8", "surrogatepass"))
                state[5] += len(piece)
        if state:
            yield closed()

    return formatted.mapInArrow(run, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
