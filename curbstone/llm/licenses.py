"""License detection: match texts against a suffix automaton of all licenses, then chain the long matches."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from curbstone.llm.batches import lengths_to_offsets, flatten_bytes, slices, split_bytes
from curbstone.llm.columns import or_empty
from curbstone.llm.license_texts import PHRASES, TEMPLATES
from curbstone.llm.suffix_automaton import SuffixAutomaton

_NO_TOKEN = -1

_PHRASE = pa.struct([("label", pa.string()), ("start", pa.int64())])
_SPAN = pa.struct(
    [
        ("label", pa.string()),
        *(
            (name, pa.int64())
            for name in ("start", "end", "template_start", "template_end")
        ),
        ("coverage", pa.float64()),
    ]
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "phrases": pa.list_(_PHRASE),
        "spans": pa.list_(_SPAN),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class LicenseScanConfig:
    """Reference texts and matching thresholds for a license scan.

    Attributes:
        phrases: (label, text) pairs that must match exactly. Every occurrence is reported.
        templates: (label, text) pairs that may also match partially or with edits.
        min_match: minimum number of consecutive words in a partial template match.
        max_gap: maximum number of words between two chained matches, in both the text and the template.
        min_coverage: minimum fraction of a template's words that a chain must cover.
        min_covered: minimum number of words that a chain must cover. Shorter templates, such as a license name,
            must match in full.
        long_chain: a chain that covers at least this many words is accepted regardless of its coverage.
    """

    phrases: Sequence[tuple[str, str]] = PHRASES
    templates: Sequence[tuple[str, str]] = TEMPLATES
    min_match: int = 4
    max_gap: int = 40
    min_coverage: float = 0.5
    min_covered: int = 12
    long_chain: int = 40


def scan_licenses(
    docs: DataFrame, config: LicenseScanConfig = LicenseScanConfig()
) -> DataFrame:
    """Scan each document for license text, without a shuffle.

    Returns ``doc_id``, ``n_words``, ``phrases``, ``spans`` and ``score`` for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters. Matching is case-insensitive for A-Z, and
    positions are zero-based word offsets. A phrase has ``label`` and ``start``. A span has ``label``, ``start``,
    ``end``, ``template_start``, ``template_end`` and ``coverage``. When spans mostly overlap, the best-matching
    template is kept, with ties broken by template order. ``score`` is the highest coverage, 1 if a phrase matched,
    or 0 if nothing matched.

    Null text is treated as empty, and long texts are not truncated. IDs are passed through and may be null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), or_empty("text").cast("binary").alias("text")
    )
    return texts.mapInArrow(
        _Scanner(config).scan_batches, from_arrow_schema(_RESULT_SCHEMA)
    )


class _Chain(NamedTuple):
    """One or more matches that occur in the same order in a text and in a single template."""

    start: int
    end: int
    template_start: int
    template_end: int
    covered: int

    def followed_by(self, match: "_Chain") -> "_Chain":
        gain = min(
            match.covered, match.end - self.end, match.template_end - self.template_end
        )
        return _Chain(
            self.start,
            match.end,
            self.template_start,
            match.template_end,
            self.covered + gain,
        )


class _Scanner:
    def __init__(self, config: LicenseScanConfig) -> None:
        self.scan = config
        self.labels = [label for label, _ in (*config.phrases, *config.templates)]
        words, offsets = _tokenize(
            pa.array(
                [text for _, text in (*config.phrases, *config.templates)], pa.string()
            )
        )
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.sizes = np.diff(offsets).tolist()
        sequences = np.split(encoded.indices.to_numpy(), offsets[1:-1])
        self.automaton = SuffixAutomaton([tokens.tolist() for tokens in sequences])
        self.may_complete = np.array(
            [bool(sequences) for sequences in self.automaton.completes]
        )

    def scan_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, offsets = _tokenize(batch["text"])
            phrases, matches = self._matches(words, offsets)
            rows = range(len(batch))
            spans = [
                self._spans(matches[row]) if row in matches else [] for row in rows
            ]
            scores = [
                (
                    1.0
                    if phrases[row]
                    else max((span[-1] for span in spans[row]), default=0.0)
                )
                for row in rows
            ]
            columns = [
                batch["doc_id"],
                np.diff(offsets),
                [phrases[row] for row in rows],
                spans,
                scores,
            ]
            yield pa.record_batch(columns, schema=_RESULT_SCHEMA)

    def _matches(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[dict[int, list], dict[int, dict[int, set]]]:
        """Return phrase matches keyed by row, and template matches keyed by row and template."""
        phrases = defaultdict(list)
        matches = defaultdict(lambda: defaultdict(set))
        for row, end, state, length, is_long in self._notable_words(words, offsets):
            for seq_id, size in self.automaton.whole_sequences(state, length):
                if seq_id < len(self.scan.phrases):
                    phrases[row].append((self.labels[seq_id], end - size))
                else:
                    matches[row][seq_id].add(_Chain(end - size, end, 0, size, size))
            for seq_id, template_end in self.automaton.ends(state) if is_long else ():
                if seq_id >= len(self.scan.phrases):
                    matches[row][seq_id].add(
                        _Chain(
                            end - length,
                            end,
                            template_end - length,
                            template_end,
                            length,
                        )
                    )
        return phrases, matches

    def _notable_words(
        self, words: pa.Array, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, bool]]:
        """Find candidate end positions of full phrases or templates and of long maximal matches.

        Returns tuples of (row, end position, automaton state, match length, whether it is a long maximal match).
        """
        tokens = pc.index_in(words, self.vocabulary).fill_null(_NO_TOKEN).to_numpy()
        tokens = np.insert(tokens, offsets[1:], _NO_TOKEN)
        offsets = offsets + np.arange(len(offsets))

        # An out-of-vocabulary word resets the automaton to its root, so the rest of a run of them can be skipped.
        is_known = tokens != _NO_TOKEN
        positions = np.flatnonzero(is_known | np.roll(is_known, 1))
        states, lengths = np.array(
            self.automaton.matching_statistics(tokens[positions].tolist()), np.int64
        )
        is_long = (lengths >= self.scan.min_match) & (np.roll(lengths, -1) <= lengths)
        hits = np.flatnonzero(is_long | self.may_complete[states])
        rows = np.searchsorted(offsets, positions[hits], "right") - 1
        columns = (
            rows,
            positions[hits] + 1 - offsets[rows],
            states[hits],
            lengths[hits],
            is_long[hits],
        )
        return zip(*(column.tolist() for column in columns))

    def _spans(self, matches: dict[int, set[_Chain]]) -> list[tuple]:
        """Return spans for chains that meet the length or coverage threshold, resolving overlaps by best match."""
        config, candidates = self.scan, []
        for seq_id, segments in matches.items():
            size = self.sizes[seq_id]
            required = min(
                max(config.min_coverage * size, min(config.min_covered, size)),
                config.long_chain,
            )
            chains = (
                chain
                for chain in _chain_matches(sorted(segments), config.max_gap)
                if chain.covered >= required
            )
            candidates.extend(
                (size - 2 * chain.covered, seq_id, chain) for chain in chains
            )
        spans, used_positions = [], set()
        for _, seq_id, chain in sorted(candidates):
            positions = range(chain.start, chain.end)
            if 2 * len(used_positions.intersection(positions)) <= len(positions):
                used_positions.update(positions)
                spans.append(
                    (
                        self.labels[seq_id],
                        *chain[:-1],
                        chain.covered / self.sizes[seq_id],
                    )
                )
        return sorted(spans, key=lambda span: span[1])


def _chain_matches(matches: Sequence[_Chain], max_gap: int) -> Iterator[_Chain]:
    """Yield the highest-coverage chain ending at each match, in text order."""
    active_chains: list[_Chain] = []
    for match in matches:
        active_chains = [
            chain for chain in active_chains if match.start - chain.end <= max_gap
        ]
        extended_chains = (
            chain.followed_by(match)
            for chain in active_chains
            if chain.end < match.end
            and match.template_start - max_gap
            <= chain.template_end
            < match.template_end
        )
        active_chains.append(
            max((match, *extended_chains), key=lambda chain: chain.covered)
        )
        yield active_chains[-1]


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of lowercased words and the offsets that delimit each text's words."""
    data, offsets = flatten_bytes(texts)
    table = bytes(
        byte if byte > 127 or chr(byte).isalnum() else 0
        for byte in bytes(range(256)).lower()
    )
    normalized = np.insert(
        np.frombuffer(data.tobytes().translate(table), np.uint8), offsets, 0
    )
    in_word = normalized > 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    words = split_bytes(
        normalized[in_word], lengths_to_offsets(boundaries[1::2] - boundaries[::2])
    )
    return words, np.searchsorted(boundaries[::2], offsets + np.arange(len(offsets)))
