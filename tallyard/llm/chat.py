"""Chat formatting: detect each record's layout from its schema fingerprint, then render it.

Instruction and dialogue datasets use many schemas for the same content. A hash of a record's nested
field paths selects a declarative ``RecordLayout`` that maps the record to normalised turns.
A ``ChatTemplate`` then renders the turns as one string and computes the spans of the loss mask.

All transformations are row-level Spark expressions and need no shuffle or Python worker.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions import ColumnOrName, as_column
from tallyard.llm.common.rows import (
    pack_passthrough_columns,
    unpack_passthrough_columns,
)

TURNS_TYPE = "array<struct<role:string,text:string>>"
_SPANS_TYPE = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role. Its text is the non-empty fields joined by a blank line.

    The turn is omitted if all of its fields are missing or null.
    """

    role: str
    paths: tuple[str, ...]

    def extract(self, record: Column) -> Column:
        """Extract the turn as an array of zero or one elements."""
        values = F.array_compact(
            F.array(*(_get_text_at_path(record, path) for path in self.paths))
        )
        turn = _build_turn(
            F.lit(self.role), F.array_join(F.array_remove(values, ""), "\n\n")
        )
        return F.when(F.size(values) > 0, F.array(turn)).otherwise(F.array())


@dataclass(frozen=True)
class TurnList:
    """A list of messages, each with a speaker field. ``roles`` maps speakers to canonical roles."""

    path: str
    role_field: str
    text_field: str
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths that this part reads."""
        return f"{self.path}[].{self.role_field}", f"{self.path}[].{self.text_field}"

    def extract(self, record: Column) -> Column:
        """Extract one turn per message."""

        def to_turn(message: Column) -> Column:
            role = speaker = _get_text_at_path(message, self.role_field)
            for alias, canonical_role in self.roles.items():
                role = F.when(speaker == alias, canonical_role).otherwise(role)
            return _build_turn(role, _get_text_at_path(message, self.text_field))

        return F.transform(
            F.try_variant_get(record, f"$.{self.path}", "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class RecordLayout:
    """A mapping from one record schema to turns: its ordered parts and optional field paths."""

    name: str
    parts: tuple[Turn | TurnList, ...]
    optional: tuple[str, ...] = ()

    @property
    def paths(self) -> set[str]:
        """The field paths that the layout reads."""
        return {path for part in self.parts for path in part.paths}

    def fingerprints(self) -> Iterator[str]:
        """Yield the fingerprint of every set of paths that the layout accepts."""
        for num_omitted in range(len(self.optional) + 1):
            for omitted_paths in combinations(self.optional, num_omitted):
                joined_paths = "\n".join(sorted(self.paths.difference(omitted_paths)))
                yield hashlib.sha256(joined_paths.encode()).hexdigest()


_SYSTEM = Turn("system", ("system",))
_ROLE_ALIASES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

# Layouts that are common among public instruction and dialogue datasets.
LAYOUTS = (
    RecordLayout(
        "messages", (_SYSTEM, TurnList("messages", "role", "content")), ("system",)
    ),
    RecordLayout(
        "conversations",
        (_SYSTEM, TurnList("conversations", "from", "value", _ROLE_ALIASES)),
        ("system",),
    ),
    RecordLayout(
        "dialogue", (TurnList("dialogue.turns", "speaker", "utterance", _ROLE_ALIASES),)
    ),
    RecordLayout(
        "instruction",
        (
            _SYSTEM,
            Turn("user", ("instruction", "input")),
            Turn("assistant", ("output",)),
        ),
        ("system", "input"),
    ),
    RecordLayout(
        "prompt",
        (_SYSTEM, Turn("user", ("prompt",)), Turn("assistant", ("completion",))),
        ("system",),
    ),
    RecordLayout(
        "question",
        (Turn("user", ("context", "question")), Turn("assistant", ("answer",))),
        ("context",),
    ),
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``start``, role, newline, text, ``end``, newline.

    Special tokens have the form ``<|name|>``. Message text is escaped by adding a backslash after
    every ``<`` that is followed by zero or more backslashes and a ``|``. This prevents special
    token injection, leaves other text unchanged and is reversible. Roles are percent-encoded.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        markers = {self.start, self.end}
        if len(markers) < 2 or not all(
            re.fullmatch(r"<\|\w+\|>", marker) for marker in markers
        ):
            raise ValueError(
                "the markers must be two different strings of the form <|name|>"
            )

    def render(self, turns: Column) -> Column:
        """Render the turns as a single string."""
        rendered_turns = F.transform(
            turns,
            lambda turn: F.concat(
                self._head(turn), _escape(turn["text"]), self._tail()
            ),
        )
        return F.array_join(rendered_turns, "")

    def loss_spans(self, turns: Column) -> Column:
        """Return the rendered text spans of ``loss_roles`` (0-based code points, end exclusive)."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["position"] + F.length(self._head(turn))
            end = start + F.length(_escape(turn["text"]))
            span = F.struct(start.alias("start"), end.alias("end"))
            is_loss_role = turn["role"].isin(*self.loss_roles)
            spans = F.when(is_loss_role, F.array_append(acc["spans"], span)).otherwise(
                acc["spans"]
            )
            return F.struct(
                (end + F.length(self._tail())).alias("position"), spans.alias("spans")
            )

        initial = F.struct(
            F.lit(0).alias("position"), F.array().cast(_SPANS_TYPE).alias("spans")
        )
        return F.aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])

    def parse(self, formatted: Column) -> Column:
        """Parse the output of ``render`` back into turns."""
        pattern = F.lit(
            rf"(?s){re.escape(self.start)}([^\n]*)\n(.*?){re.escape(self.end)}\n"
        )
        roles, texts = (
            F.regexp_extract_all(formatted, pattern, group) for group in (1, 2)
        )
        return F.zip_with(
            roles,
            texts,
            lambda role, text: _build_turn(F.url_decode(role), _unescape(text)),
        )

    def _head(self, turn: Column) -> Column:
        return F.concat(F.lit(self.start), F.url_encode(turn["role"]), F.lit("\n"))

    def _tail(self) -> Column:
        return F.lit(f"{self.end}\n")


def normalize_turns(
    records: DataFrame,
    record: ColumnOrName = "record",
    layouts: Sequence[RecordLayout] = LAYOUTS,
) -> DataFrame:
    """Add ``field_paths``, ``fingerprint``, ``layout`` and ``turns`` to rows with a JSON record.

    For a table of typed columns, pass ``record=F.to_json(F.struct("*"))``. The fingerprint covers
    only paths that some layout reads, so ids and other metadata do not affect it.

    All rows are kept, including duplicates. Layout and turns are null if the record is null,
    malformed or unrecognised, or has an empty message list. A null role or text in a message
    becomes an empty string. Input columns with the same name as an output column are overwritten.
    """
    layout_by_fingerprint = _layout_names(layouts)
    known_paths = sorted(set().union(*(layout.paths for layout in layouts)))
    parsed = F.col("parsed")
    joined_paths = F.array_join(
        F.array_intersect(F.lit(known_paths), "field_paths"), "\n"
    )
    layout_lookup = F.create_map(
        *map(F.lit, chain.from_iterable(layout_by_fingerprint.items()))
    )
    turns = F.lit(None).cast(TURNS_TYPE)
    for layout in layouts:
        layout_turns = F.concat(*(part.extract(parsed) for part in layout.parts))
        turns = F.when(F.col("layout") == layout.name, layout_turns).otherwise(turns)
    max_depth = max(path.count(".") for path in known_paths) + 1
    with_layout_df = (
        pack_passthrough_columns(records, parsed=F.try_parse_json(as_column(record)))
        .withColumn(
            "field_paths", F.sort_array(_extract_field_paths(parsed, max_depth))
        )
        .withColumn("fingerprint", F.sha2(joined_paths, 256))
        .withColumn("layout", F.try_element_at(layout_lookup, F.col("fingerprint")))
    )
    layout_columns = {
        name: F.col(name) for name in ("field_paths", "fingerprint", "layout")
    }
    return unpack_passthrough_columns(
        with_layout_df, {**layout_columns, "turns": turns}
    )


def format_chats(
    records: DataFrame,
    record: ColumnOrName = "record",
    layouts: Sequence[RecordLayout] = LAYOUTS,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Apply ``normalize_turns`` and add the ``formatted`` text and its ``loss_spans``.

    Both are null when ``turns`` is null. Text is never truncated. Empty input gives empty output.
    """
    turns = F.col("turns")
    return normalize_turns(records, record, layouts).withColumns(
        {"formatted": template.render(turns), "loss_spans": template.loss_spans(turns)}
    )


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return _unescape(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(spans, extract_span), "")


def _layout_names(layouts: Sequence[RecordLayout]) -> dict[str, str]:
    names: dict[str, str] = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"{names[fingerprint]} and {layout.name} accept the same fields"
                )
    return names


def _extract_field_paths(value: Column, depth: int) -> Column:
    """Return a variant's distinct field paths, up to ``depth`` objects deep. ``[]`` marks arrays."""
    fields = F.coalesce(value.try_cast("map<string,variant>"), F.create_map())
    if depth == 1:
        return F.map_keys(fields)

    def get_entry_paths(entry: Column) -> Column:
        def get_child_paths(child: Column, separator: str) -> Column:
            subpaths = _extract_field_paths(child, depth - 1)
            return F.transform(
                subpaths, lambda path: F.concat(entry["key"], F.lit(separator), path)
            )

        elements = entry["value"].try_cast("array<variant>")
        array_paths = F.flatten(
            F.transform(elements, lambda element: get_child_paths(element, "[]."))
        )
        return F.array_append(
            F.coalesce(array_paths, get_child_paths(entry["value"], ".")), entry["key"]
        )

    return F.array_distinct(
        F.flatten(F.transform(F.map_entries(fields), get_entry_paths))
    )


def _get_text_at_path(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _build_turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")
