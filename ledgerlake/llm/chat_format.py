"""Chat records of mixed layouts as marked-up training text with a loss mask.

The nested paths of a record's text fields are its schema fingerprint; numbers, flags and fields that
describe the record, such as ids and names, are left out. The fingerprint selects a declarative mapping
that says where the record keeps roles and texts, so prompt, instruction and message
layouts all become the same canonical turns. Each turn becomes one piece of formatted text; a
conversation's text is its pieces in order, so that a very long conversation never has to fit into
one row. Control strings inside texts are escaped and can be restored exactly.

Defined results: a NULL or missing text or role is empty; a record that is no JSON object, names
a field twice, is nested too deeply to read, or whose layout no mapping knows, becomes one turn of role
`unknown` with the record itself as text, so no text is lost; turns
without a number come first, and turns with equal numbers are ordered by role and text; repeated
rows are repeated turns; further columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.sinks import write_and_read

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
# Starts of control strings: this template's own marks and the common <s>, </s>, [INST], [/INST].
CONTROL = re.compile(r"<(?=\||/?s>)|\[(?=/?INST\])")


@dataclass(frozen=True)
class Mapping:
    """Where a layout keeps its turns. turns: (role, path of the text) in order. With `each`, the
    list at that path has a turn per element, with its role and text under `role` and `text`."""

    paths: tuple[str, ...]
    turns: tuple[tuple[str, str], ...] = ()
    each: str = ""
    role: str = ""
    text: str = ""
    names: dict[str, str] = field(default_factory=dict)


# Fields that describe a record, with everything below them.
METADATA = {"id", "name", "source", "meta", "metadata", "model", "lang", "language", "license", "date", "created_at", "url", "tags"}
SHARED_NAMES = {"human": "user", "gpt": "assistant"}
MAPPINGS = (
    Mapping(("prompt",), (("user", "prompt"),)),
    Mapping(("completion",), (("assistant", "completion"),)),
    Mapping(("prompt", "completion"), (("user", "prompt"), ("assistant", "completion"))),
    Mapping(("prompt", "response"), (("user", "prompt"), ("assistant", "response"))),
    Mapping(("system", "prompt", "completion"), (("system", "system"), ("user", "prompt"), ("assistant", "completion"))),
    Mapping(("prompt", "chosen", "rejected"), (("user", "prompt"), ("assistant", "chosen"), ("rejected", "rejected"))),
    Mapping(("instruction", "output"), (("user", "instruction"), ("assistant", "output"))),
    Mapping(("instruction", "input", "output"), (("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    Mapping(("role", "content"), each=".", role="role", text="content"),
    Mapping(("messages[].role", "messages[].content"), each="messages", role="role", text="content"),
    Mapping(("conversations[].from", "conversations[].value"), each="conversations", role="from", text="value", names=SHARED_NAMES),
)


def text_paths(value, used: set[str], at: str = "") -> set[str]:
    """Paths of all texts of a JSON value but metadata, and of whatever else is at a path in `used`; the
    elements of a list share one path."""
    if isinstance(value, dict):
        return {p for k, v in value.items() if k not in METADATA for p in text_paths(v, used, f"{at}.{k}" if at else k)}
    if isinstance(value, list):
        return {p for v in value for p in text_paths(v, used, f"{at}[]")}
    return {at} if at in used or isinstance(value, str) and value.strip() else set()


def unique_fields(pairs: list[tuple]) -> dict:
    record = dict(pairs)
    if len(record) < len(pairs):
        raise ValueError("A field occurs twice.")
    return record


def fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def escape(text: str) -> str:
    """Double each backslash and put one behind the first character of each control string."""
    return CONTROL.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def turns_of(text: str | None, mappings: dict[str, Mapping], used: set[str]) -> list[tuple[str, str]]:
    """(role, text) of the canonical turns of one JSON record; `used` are the paths of all mappings."""
    try:
        value = json.loads(text or "", object_pairs_hook=unique_fields)
        mapping = mappings.get(fingerprint(text_paths(value, used))) if isinstance(value, dict) else None
    except (ValueError, RecursionError):
        mapping = None
    if mapping is None:
        return [("unknown", text or "")]
    words = lambda x: "" if x is None else x if isinstance(x, str) else json.dumps(x, ensure_ascii=False)
    if not mapping.each:
        return [(role, words(value[path])) for role, path in mapping.turns]
    items = [value] if mapping.each == "." else value[mapping.each]
    if not all(isinstance(item, dict) for item in items):
        return [("unknown", text or "")]
    return [(mapping.names.get(r := words(item.get(mapping.role)), r), words(item.get(mapping.text))) for item in items]


def format_records(records: DataFrame, mappings: tuple[Mapping, ...] = MAPPINGS) -> DataFrame:
    """Formatted pieces of the records (conv_id, turn, record): the text of each turn with its
    marks, and the range of its characters that a model is trained on (empty but for assistants)."""
    known, used = {fingerprint(m.paths): m for m in mappings}, {path for m in mappings for path in m.paths}

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, turn, record in batch.itertuples(index=False):
                for nth, (role, text) in enumerate(turns_of(record, known, used)):
                    head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
                    end = len(head) + len(body) if role == "assistant" else len(head)
                    rows.append((conv_id, None if pd.isna(turn) else int(turn), nth, head + body + END, len(head), end))
            out = pd.DataFrame(rows, columns=["conv_id", "turn", "nth", "piece", "loss_from", "loss_to"])
            yield out.astype({"turn": "Int64"})

    return records.select("conv_id", "turn", "record").mapInPandas(
        pieces, "conv_id bigint, turn bigint, nth int, piece string, loss_from int, loss_to int")


def describe_formatted(pieces: DataFrame) -> DataFrame:
    """Parse formatted pieces back into turns and digest them per conversation.

    A conversation is read in order and hashed as it passes, so memory doesn't depend on its length. Its
    digest depends on the order of all its turns, so one task reads the whole conversation.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, turns, loss, counts = None, None, None, [0, 0, 0]
        close = lambda: (at, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2])
        for batch in batches:
            done = []
            for conv_id, piece, start, end in batch.itertuples(index=False):
                if turns is None or conv_id != at:
                    if turns is not None:
                        done.append(close())
                    at, turns, loss, counts = conv_id, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                role, _, text = piece[len(TURN):-len(END)].partition(TEXT)
                turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                trained = unescape(piece[start:end])
                loss.update(trained.encode())
                counts = [counts[0] + 1, counts[1] + len(trained), counts[2] + len(piece)]
            yield pd.DataFrame(done, columns=columns)
        if turns is not None:
            yield pd.DataFrame([close()], columns=columns)

    ordered = (pieces.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "nth", "piece")
               .select("conv_id", "piece", "loss_from", "loss_to"))
    return ordered.mapInPandas(digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                       "loss_sha256 string, formatted_chars bigint")


def format_and_verify(records: DataFrame, folder: str) -> DataFrame:
    """Write the formatted conversations as a table in `folder`, read it back and describe it."""
    return describe_formatted(write_and_read(format_records(records), f"{folder}/formatted").where(F.col("conv_id").isNotNull()))
