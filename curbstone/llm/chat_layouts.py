"""Normalize chat records into canonical turns, detecting each record's layout from its field paths."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbstone.functions.arrays import let
from curbstone.llm.columns import expand_struct_once, or_empty

_PATH_SEGMENT = r"\.[^.\[]+|\[\]"


@dataclass(frozen=True)
class Fields:
    """Maps the text fields at ``paths``, joined by blank lines, to a single turn with a fixed role.

    An ``optional`` turn is omitted if its text is empty.
    """

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def turns(self, record: Column) -> Column:
        text = F.concat_ws(
            "\n\n",
            *(F.nullif(_text_at(record, path), F.lit("")) for path in self.paths),
        )
        turns = F.array(_turn(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """Maps each message in the array at ``within`` to a turn. If ``within`` is None, the record itself is the message.

    ``role`` and ``text`` are paths relative to a message. An array of parts on the text path is joined with newlines.
    Roles are renamed using ``roles``; unmapped roles pass through unchanged.
    """

    within: str | None
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        return tuple(
            f"{self.within}[]{path}" if self.within else path
            for path in (self.role, self.text)
        )

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _text_at(message, self.role)
            mapped_roles = [
                F.when(role == source, target) for source, target in self.roles.items()
            ]
            return _turn(F.coalesce(*mapped_roles, role), _text_at(message, self.text))

        return F.transform(
            _list_at(record, self.within) if self.within else F.array(record), to_turn
        )


@dataclass(frozen=True)
class Layout:
    """A chat record schema. Matching records have every path in ``parts``, but may omit those in ``optional``."""

    name: str
    parts: tuple[Fields | Messages, ...]
    optional: tuple[str, ...] = ()

    def turns(self, record: Column) -> Column:
        """Extract the canonical turns from a variant record."""
        return F.concat(*(part.turns(record) for part in self.parts))

    def path_sets(self) -> Iterator[frozenset[str]]:
        """Yield every set of field paths that is valid for this layout, including path prefixes."""
        required = [
            path
            for part in self.parts
            for path in part.paths
            if path not in self.optional
        ]
        for count in range(len(self.optional) + 1):
            for optional_subset in combinations(self.optional, count):
                paths = (*required, *optional_subset)
                yield frozenset(
                    path[: segment.end()]
                    for path in paths
                    for segment in re.finditer(_PATH_SEGMENT, path)
                )


_SYSTEM = Fields("system", (".system",), optional=True)


def _prompt_response_layout(
    name: str,
    prompt_paths: tuple[str, ...],
    response_path: str,
    unused: tuple[str, ...] = (),
) -> Layout:
    parts = _SYSTEM, Fields("user", prompt_paths), Fields("assistant", (response_path,))
    return Layout(name, parts, optional=(".system", *prompt_paths[1:], *unused))


LAYOUTS = (
    Layout("message", (Messages(None, ".role", ".text"),)),
    Layout("message_content", (Messages(None, ".role", ".content"),)),
    Layout(
        "messages", (_SYSTEM, Messages(".messages", ".role", ".content")), (".system",)
    ),
    Layout(
        "message_parts",
        (_SYSTEM, Messages(".messages", ".role", ".content[].text")),
        (".system",),
    ),
    Layout(
        "from_value",
        (
            _SYSTEM,
            Messages(
                ".conversations",
                ".from",
                ".value",
                {"human": "user", "gpt": "assistant"},
            ),
        ),
        (".system",),
    ),
    _prompt_response_layout(
        "instruction_output", (".instruction", ".input"), ".output", unused=(".text",)
    ),
    _prompt_response_layout(
        "instruction_response", (".instruction", ".context"), ".response"
    ),
    _prompt_response_layout("prompt_completion", (".prompt",), ".completion"),
    _prompt_response_layout("prompt_response", (".prompt",), ".response"),
    _prompt_response_layout("question_answer", (".question", ".context"), ".answer"),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Detect the ``layout`` of each record and extract its ``turns``.

    Expects the columns ``conv_id``, ``position`` and ``record`` (a struct or a JSON string).

    ``fingerprint`` hashes only the nested field paths that appear in some layout, so field order, values and
    unrelated metadata don't affect it. Each turn has ``role`` and ``text``, with nulls replaced by empty strings.
    Records that are null, are invalid JSON or match no layout are returned with null ``layout`` and ``turns``.
    Duplicate rows are kept, other columns are ignored, and empty input produces empty output.
    """
    path_sets = [(layout, paths) for layout in layouts for paths in layout.path_sets()]
    if len({paths for _, paths in path_sets}) < len(path_sets):
        raise ValueError("Two layouts have the same fields")
    known_paths = sorted(frozenset().union(*(paths for _, paths in path_sets)))
    max_depth = max(len(re.findall(_PATH_SEGMENT, path)) for path in known_paths)
    fingerprints = F.array(
        *(F.xxhash64(F.lit(" ".join(sorted(paths)))) for _, paths in path_sets)
    )
    name_by_fingerprint = F.map_from_arrays(
        fingerprints, F.lit([layout.name for layout, _ in path_sets])
    )

    def apply_layout(record: Column, fingerprint: Column) -> Column:
        name = F.try_element_at(name_by_fingerprint, fingerprint)
        mappings = (
            F.when(name == layout.name, layout.turns(record)) for layout in layouts
        )
        return F.struct(
            fingerprint.alias("fingerprint"),
            name.alias("layout"),
            F.coalesce(*mappings).alias("turns"),
        )

    def parse_record(record: Column) -> Column:
        matched_paths = F.array_intersect(
            F.split(F.lit(" ".join(known_paths)), " "), field_paths(record, max_depth)
        )
        return let(
            F.xxhash64(F.array_join(matched_paths, " ")),
            lambda fingerprint: apply_layout(record, fingerprint),
        )

    as_variant = (
        F.to_variant_object
        if isinstance(records.schema["record"].dataType, StructType)
        else F.try_parse_json
    )
    return records.select(
        "conv_id",
        "position",
        expand_struct_once(let(as_variant("record"), parse_record)),
    )


def field_paths(value: Column, max_depth: int) -> Column:
    """Return a variant's distinct field paths of up to ``max_depth`` segments, such as ``.messages[].role``."""
    if max_depth == 0:
        return F.array().cast("array<string>")

    def make_child(segment: Column, child_value: Column) -> Column:
        return F.struct(segment.alias("step"), child_value.alias("inner"))

    def get_child_paths(child: Column) -> Column:
        suffixes = F.array_prepend(field_paths(child["inner"], max_depth - 1), "")
        return F.transform(suffixes, lambda suffix: F.concat(child["step"], suffix))

    entries = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    children = F.coalesce(
        F.transform(
            entries,
            lambda entry: make_child(
                F.concat(F.lit("."), entry["key"]), entry["value"]
            ),
        ),
        F.transform(_list_at(value, ""), lambda item: make_child(F.lit("[]"), item)),
        F.array(),
    )
    return F.array_distinct(F.flatten(F.transform(children, get_child_paths)))


def turns_to_records(turns: DataFrame) -> DataFrame:
    """Convert one row per turn (``conv_id``, ``turn``, ``role``, ``text``) into records for ``normalize_turns``."""
    return turns.select(
        "conv_id",
        F.col("turn").alias("position"),
        F.struct("role", "text").alias("record"),
    )


def _turn(role: Column, text: Column) -> Column:
    return F.struct(or_empty(role).alias("role"), or_empty(text).alias("text"))


def _list_at(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"${path}", "array<variant>")


def _text_at(value: Column, path: str) -> Column:
    outer_path, array_marker, inner_path = path.partition("[]")
    plain_text = F.try_variant_get(value, f"${outer_path}", "string")
    if not array_marker:
        return plain_text
    parts = F.transform(
        _list_at(value, outer_path), lambda part: _text_at(part, inner_path)
    )
    return F.coalesce(F.array_join(parts, "\n"), plain_text)
