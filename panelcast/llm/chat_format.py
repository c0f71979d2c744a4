"""Chat turns as marked training text that parses back to the same turns.

Each turn is rendered, parsed and compared with its source. Control strings inside a
text conflict with the markup, also where this parser would read past them: any other
reader would take them for turns. They are escaped, and the turn is compared again. Rendered turns end themselves, so a
conversation's text is its turns in order and parses turn by turn.

    user        [INST] text [/INST]
    assistant   <s> text </s>
    other       [TURN name] text [/TURN]        the name is percent-encoded

An escape puts one backslash after the first character of a control string, or
one more where the text has some there already.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame

_CONTROL = r"(?=/?(?:s>|INST\]|TURN[ \]]))"
_ESCAPE = re.compile(rf"([<\[]\\*){_CONTROL}")
_UNESCAPE = re.compile(rf"([<\[]\\*)\\{_CONTROL}")
_OPEN = re.compile(r"(\[INST\]|<s>|\[TURN ([^ \]]*)\]) ")
_CLOSE = {"[": " [/TURN]", "[INST]": " [/INST]", "<s>": " </s>"}
_ASSISTANT = "assistant"


class NotRecoverable(ValueError):
    """A text that isn't a sequence of rendered turns."""


def parse(text: str) -> list[tuple[str, str, int, int]]:
    """Read rendered turns back: role, text, and where the text starts and ends while still escaped."""
    turns, at = [], 0
    while at < len(text):
        opened = _OPEN.match(text, at)
        close = _CLOSE.get(opened[1], _CLOSE["["]) if opened else ""
        end = text.find(close, opened.end()) if opened else -1
        if end < 0:
            raise NotRecoverable(f"no turn at character {at}")
        role = {"[INST]": "user", "<s>": _ASSISTANT}.get(opened[1]) or unquote(opened[2])
        turns.append((role, _UNESCAPE.sub(r"\1", text[opened.end() : end]), opened.end(), end))
        at = end + len(close)
    return turns


def _recovers(rendered: str, role: str, text: str) -> bool:
    try:
        return [t[:2] for t in parse(rendered)] == [(role, text)]
    except NotRecoverable:
        return False


def render(role: str, text: str) -> str:
    """One turn as text that parses back to it, with no control string inside but escaped ones."""
    start = {"user": "[INST]", _ASSISTANT: "<s>"}.get(role, f"[TURN {quote(role, safe='')}]")
    close = _CLOSE.get(start, _CLOSE["["])
    rendered = f"{start} {text}{close}"
    if _ESCAPE.search(text) or not _recovers(rendered, role, text):
        rendered = f"{start} {_ESCAPE.sub(r'\1\\', text)}{close}"
        if not _recovers(rendered, role, text):
            raise NotRecoverable(f"a turn of {len(text)} characters doesn't parse back")
    return rendered


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roles, texts = (batch.column(c).to_pylist() for c in ("role", "text"))
        rendered = [render(r or "", t or "") for r, t in zip(roles, texts)]
        spans = [parse(x)[0] for x in rendered]
        learnt = [s[2:] if s[0] == _ASSISTANT else (None, None) for s in spans]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("turn"), pa.array(rendered, pa.string()),
             *(pa.array([s[i] for s in learnt], pa.int32()) for i in range(2))],
            ["conv_id", "turn", "formatted", "loss_start", "loss_end"])


def format_turns(conversations: DataFrame) -> DataFrame:
    """Render every row of ``conversations (conv_id, turn, role, text)``.

    Returns ``conv_id``, ``turn``, ``formatted`` and the span of ``formatted`` to
    train on, ``loss_start`` to ``loss_end``, null for all roles but the
    assistant. A conversation's text is its rows' ``formatted`` in turn order.
    Null texts and roles are empty strings. Repeated rows stay. Other columns are
    ignored.
    """
    rows = conversations.selectExpr("cast(conv_id as long) conv_id", "cast(turn as long) turn",
                                    "cast(role as string) role", "cast(text as string) text")
    return rows.mapInArrow(_format, "conv_id long, turn long, formatted string, loss_start int, loss_end int")


class _Digest:
    """Digests of one conversation, fed turn by turn."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, start: int | None, end: int | None) -> None:
        for role, text, *_ in parse(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        if start is not None:
            learnt = _UNESCAPE.sub(r"\1", formatted[start:end])
            self.loss.update(learnt.encode())
            self.loss_chars += len(learnt)
        self.formatted_chars += len(formatted)

    def row(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, digest = None, None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
            if digest is None or conv_id != conversation:
                if digest:
                    done.append((conversation, *digest.row()))
                conversation, digest = conv_id, _Digest()
            digest.add(*turn)
        yield pa.RecordBatch.from_pylist([dict(zip(_DIGESTS.names, r)) for r in done], _DIGESTS)
    if digest:
        yield pa.RecordBatch.from_pylist([dict(zip(_DIGESTS.names, (conversation, *digest.row())))], _DIGESTS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Parse the output of ``format_turns`` back and digest each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text,
    newline per turn), ``loss_chars`` and ``loss_sha256`` (the unescaped text
    under the loss spans), ``formatted_chars``. Rows of one turn number are taken
    in the order of their formatted text. Turns stream through the digests in
    order, so a conversation of any length needs no more memory than one batch.
    """
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
