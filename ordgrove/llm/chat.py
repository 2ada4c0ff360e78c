"""Convert chat records of different layouts into one marked-up text with a loss mask.

A record's layout is recognised by a hash of its nested field paths, which selects a
declarative mapping to turns.  The template marks every turn and escapes control
strings inside texts, so that the turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings that steer chat models.  Each starts with a sign that occurs nowhere else in them,
#: so none can arise where a text and a mark meet.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
OPEN, CLOSE = CONTROL[0], CONTROL[1] + "\n"

#: Layouts: either a list of messages with the fields for role and text, or fields in turn order with their roles.
LAYOUTS = [
    {"list": "messages", "role": "role", "text": "content"},
    {"list": "messages", "role": "role", "text": "content", "ignored": ["turn"]},
    {"list": "conversations", "role": "from", "text": "value"},
    {"list": "conversations", "role": "from", "text": "value", "ignored": ["turn"]},
    {"turns": [("prompt", "user"), ("response", "assistant")]},
    {"turns": [("system", "system"), ("prompt", "user"), ("response", "assistant")]},
    {"turns": [("instruction", "user"), ("output", "assistant")]},
]
ROLES = {"human": "user", "gpt": "assistant"}

_ESCAPE = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROL))
_UNESCAPE = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL))


def escape(text: str) -> str:
    r"""Put a backslash after the first sign of every control string: ``</s>`` becomes ``<\/s>``, that ``<\\/s>``."""
    return _ESCAPE.sub(r"\\", text)


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return _UNESCAPE.sub("", text)


def field_paths(value: object, path: str = "") -> set[str]:
    """Nested field names of a record; list items share one path."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}") for k, v in value.items())) if value else {path}
    if isinstance(value, list):
        return set().union(*(field_paths(v, path + "[]") for v in value)) if value else {path + "[]"}
    return {path}


def fingerprint(paths: set[str]) -> str:
    """A hash of a record's field paths, equal for all records of one layout."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _layout_paths(layout: dict) -> set[str]:
    if "list" in layout:
        return {f".{layout['list']}[].{field}" for field in (layout["role"], layout["text"], *layout.get("ignored", ()))}
    return {f".{field}" for field, _ in layout["turns"]}


def mappings(layouts: list[dict]) -> dict[str, dict]:
    """The mapping of each layout by its fingerprint; an empty message list is a layout of its own."""
    empty = {fingerprint({f".{x['list']}[]"}): x for x in layouts if "list" in x}
    return empty | {fingerprint(_layout_paths(x)): x for x in layouts}


def canonical_turns(record: dict, known: dict[str, dict]) -> list[tuple[str, str]]:
    """The record's turns as (role, text), null read as empty; an unknown layout raises an error that names its fields."""
    paths = field_paths(record)
    layout = known.get(fingerprint(paths))
    if layout is None:
        raise ValueError(f"no mapping for records with the fields {sorted(paths)}")
    if "list" in layout:
        turns = [(m[layout["role"]], m[layout["text"]]) for m in record[layout["list"]]]
    else:
        turns = [(role, record[field]) for field, role in layout["turns"]]
    return [(ROLES.get(role, role) or "", text or "") for role, text in turns]


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The marked-up text, and the spans of it that training should learn: the assistant's texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = OPEN + escape(role).replace("\n", " ") + "\n"
        body = escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a marked-up text, as they were before formatting."""
    turns = []
    for part in formatted.split(OPEN)[1:]:
        role, text = part.removesuffix(CLOSE).split("\n", 1)
        turns.append((unescape(role), unescape(text)))
    return turns


def format_chats(records: DataFrame, record_col: str = "record", layouts: list[dict] = LAYOUTS) -> DataFrame:
    """Replace JSON chat records by ``formatted`` text and ``loss_spans``, an array of (start, end) in code points.

    A null record gives empty text without spans.  Line breaks in role names become
    spaces.  Other columns stay; those of the two new names are replaced.
    """
    names = [c for c in records.columns if c not in (record_col, "formatted", "loss_spans")]
    known = mappings(layouts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            done = [format_turns(canonical_turns(json.loads(r.as_py()), known) if r.is_valid else []) for r in batch.column(0)]
            spans = pa.array([[{"start": a, "end": b} for a, b in s] for _, s in done], span)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([t for t, _ in done], pa.string()), spans], [*names, "formatted", "loss_spans"]
            )

    given = records.select(F.col(record_col).alias("_record_"), *[F.col(f"`{c}`") for c in names])
    spans = F.lit(None).cast("array<struct<start:bigint,end:bigint>>")
    return given.mapInArrow(run, given.drop("_record_").withColumns({"formatted": F.lit(""), "loss_spans": spans}).schema)


def read_chats(chats: DataFrame) -> DataFrame:
    """Replace ``formatted`` and ``loss_spans`` by what they hold: ``turns`` of role and text, and ``loss_text``, unescaped."""
    names = [c for c in chats.columns if c not in ("formatted", "loss_spans", "turns", "loss_text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns, learned = [], []
            for text, spans in zip(batch.column(0), batch.column(1), strict=True):
                formatted = text.as_py() or ""
                turns.append([{"role": role, "text": body} for role, body in read_turns(formatted)])
                learned.append("".join(unescape(formatted[s["start"] : s["end"]]) for s in spans.as_py() or ()))
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(turns, turn), pa.array(learned, pa.string())], [*names, "turns", "loss_text"])

    given = chats.select("formatted", "loss_spans", *[F.col(f"`{c}`") for c in names])
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    return given.mapInArrow(run, given.drop("formatted", "loss_spans").withColumns({"turns": turns, "loss_text": F.lit("")}).schema)
