"""PII detection: rules match well-formed values, and their contexts are used to discover the rest.

Rule matches seed a bootstrapping algorithm (as in DIPRE and Snowball). An *instance* is an identifier-like string,
and a *pattern* is the one or two words before or after it. A pattern is trusted when most of its instances are known
PII. Its other instances are then labeled as PII and support further patterns. Everything runs inside the JVM.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.functions.arrays import let
from curbstone.llm.columns import (
    pack_and_join,
    document_key,
    or_empty,
    prefix_sums,
    unpack,
)
from curbstone.operators.counting import count_by
from curbstone.operators.lookup import fits_in_memory, lookup_join, measure_size_bytes
from curbstone.sources.scratch import materialize

# Possessive quantifiers and look-behinds keep all patterns linear and free of recursion on very long runs.
IDENTIFIER = (
    r"(?<![A-Za-z0-9@._%+/-])(?:\((?=[0-9]{2,4}\)))?[A-Za-z._%+/-]*+[0-9@][A-Za-z0-9@._%+/-]*+"
    r"(?:(?<=[0-9])[\x20()]{1,2}[0-9][0-9./-]*+)*+"
)
CONTEXT_WORD = r"\p{L}+"
CONTEXT_CHARACTERS = 64


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (position % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    luhn_sum = F.aggregate(
        F.transform(F.split(F.reverse(_digits(value)), ""), luhn_term),
        F.lit(0),
        lambda a, b: a + b,
    )
    return F.when(
        F.length(_digits(value)).between(13, 19), luhn_sum % 10 == 0
    ).otherwise(False)


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of PII: leftmost, non-overlapping matches of ``pattern`` that pass ``valid``."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column]


RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(9, 15),
    ),
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting context patterns.

    Attributes:
        min_characters: minimum instance length. An instance must also contain a digit or an @.
        min_known: minimum number of distinct known instances of one kind that a pattern must match.
        min_confidence: minimum pattern confidence, which is the sum of those instances' confidences divided by
            (the pattern's total instance count + 1).
        min_specificity: minimum fraction of the corpus occurrences of a pattern's words that are adjacent to an
            instance. This rules out generic patterns such as "the _".
    """

    min_characters: int = 6
    min_known: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.2


@dataclass(frozen=True)
class PiiResult:
    """The result of ``detect_pii``.

    Attributes:
        found: the document ``key`` and detected ``spans`` for each input row.
        patterns: the trusted contexts: ``pattern`` (such as "call me _"), ``kind``, ``confidence`` and ``step``.
    """

    found: DataFrame
    patterns: DataFrame

    def spans(self) -> DataFrame:
        """Return ``doc_id`` and ``spans`` for each row, with spans sorted by kind (in ``RULES`` order), then start.

        A span has ``kind``, ``start``, ``end`` (code points, end exclusive), ``confidence`` and ``step``, which is 0
        for rule matches.
        """
        return self.found.select("key.doc_id", "spans")

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span in the scanned ``docs`` with a placeholder such as ``[EMAIL]``, keeping all columns."""
        affected = count_by(self.found.where(F.size("spans") > 0), ["key", "spans"])
        rows = pack_and_join(docs, document_key(), materialize(affected))
        text = F.col("row.text")
        return unpack(
            rows,
            F.when(F.col("spans").isNull(), text).otherwise(
                _redact_spans(text, F.col("spans"))
            ),
        )


def detect_pii(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> PiiResult:
    """Detect PII that matches ``RULES``, plus identifiers that appear in the same contexts across the corpus.

    Null text is treated as empty, and long texts are not truncated. IDs may be null or duplicated. Duplicate rows get
    the same spans and add no support to a pattern, since each instance is counted once. Confidence ties go to the
    kind that sorts last alphabetically. Other columns are ignored, and empty input produces empty output.
    """
    text = or_empty("text")
    extracted = F.struct(
        _rule_spans(text).alias("spans"),
        _extract_mentions(text, config).alias("mentions"),
    )
    scan_result = F.when(text.rlike("[0-9@]"), extracted)
    scanned = materialize(
        docs.select(document_key().alias("key"), scan_result.alias("has"))
    )
    mentions = scanned.select("key", F.inline("has.mentions"))

    seeds = (
        mentions.where(F.col("kind").isNotNull())
        .groupBy("instance")
        .agg(F.min("kind").alias("kind"))
    )
    discovered, patterns = _bootstrap(
        seeds, _build_pattern_graph(docs, mentions, config), config
    )

    unlabeled = mentions.where(F.col("kind").isNull()).select(
        "key", "start", "end", "instance"
    )
    span = _span(*map(F.col, ("kind", "start", "end", "confidence", "step")))
    inferred = lookup_join(unlabeled, discovered, ["instance"]).where(
        F.col("kind").isNotNull()
    )
    inferred = materialize(
        inferred.groupBy("key").agg(F.collect_set(span).alias("added"))
    )
    combined = lookup_join(scanned.select("key", "has.spans"), inferred, ["key"])
    spans = F.flatten(F.array_compact(F.array("spans", "added")))
    return PiiResult(
        combined.select("key", _sort_by_kind(spans).alias("spans")), patterns
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the ``pattern``-``instance`` edges, with ``n_instances``, for patterns eligible to be trusted."""
    occurrences = mentions.select("instance", F.explode("patterns").alias("pattern"))
    edges = materialize(occurrences.groupBy("pattern", "instance").count())
    patterns = edges.groupBy("pattern").agg(
        F.count("*").alias("n_instances"), F.sum("count").alias("n_uses")
    )
    phrase_hash = F.xxhash64(F.array_remove(F.split("pattern", " "), "_"))
    patterns = materialize(
        patterns.where(F.col("n_instances") > config.min_known).withColumn(
            "phrase", phrase_hash
        )
    )
    specific_patterns = patterns.join(
        _count_phrases(docs, patterns.select("phrase")), "phrase"
    ).where(F.col("n_uses") >= config.min_specificity * F.col("count"))
    eligible = materialize(specific_patterns.select("pattern", "n_instances"))
    return materialize(
        lookup_join(edges.drop("count"), eligible, ["pattern"]).where(
            F.col("n_instances").isNotNull()
        )
    )


def _count_phrases(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count corpus occurrences per ``phrase`` (a unigram or bigram hash), at least for those in ``candidates``."""

    def hash_ngrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.xxhash64(word, or_empty(F.get(words, i + 1)))
        )
        return F.concat(F.transform(words, lambda word: F.xxhash64(word)), bigrams)

    occurrences = docs.select(
        F.explode(let(_context_words(F.col("text")), hash_ngrams)).alias("phrase")
    )
    if fits_in_memory(docs.sparkSession, measure_size_bytes(candidates)):
        occurrences = occurrences.join(F.broadcast(candidates), "phrase", "left_semi")
    return occurrences.groupBy("phrase").count()


def _bootstrap(
    seeds: DataFrame, edges: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the discovered instances and trusted patterns, each with ``kind``, ``confidence`` and ``step``.

    An instance's confidence is fixed at discovery, which limits how much a pattern can reinforce itself.
    Iteration stops when no new pattern is trusted, which is guaranteed because each pattern is added only once.
    """
    known = materialize(seeds.withColumns({"confidence": F.lit(1.0), "step": F.lit(0)}))
    patterns = known.limit(0).select(
        F.lit("").alias("pattern"), "kind", "confidence", "step"
    )
    for step in count(1):
        support = edges.join(known, "instance").groupBy(
            "pattern", "kind", "n_instances"
        )
        scores = support.agg(
            F.count("*").alias("n"),
            (F.sum("confidence") / (F.col("n_instances") + 1)).alias("score"),
        )
        scores = scores.withColumn("confidence", F.round("score", 6))
        passing = scores.where(
            (F.col("n") >= config.min_known)
            & (F.col("confidence") >= config.min_confidence)
        )
        trusted = materialize(
            _best_kind(passing.join(patterns, "pattern", "left_anti"), "pattern", step)
        )
        if trusted.isEmpty():
            break
        matched = lookup_join(edges, trusted, ["pattern"]).where(
            F.col("kind").isNotNull()
        )
        known = known.union(
            materialize(
                _best_kind(
                    matched.join(known, "instance", "left_anti"), "instance", step
                )
            )
        )
        patterns = patterns.union(trusted)
    return known.where(F.col("step") > 0), patterns


def _best_kind(scores: DataFrame, key: str, step: int) -> DataFrame:
    best = scores.groupBy(key).agg(F.max(F.struct("confidence", "kind")).alias("best"))
    return best.select(key, "best.kind", "best.confidence", F.lit(step).alias("step"))


def _matches(
    text: Column,
    pattern: str,
    map_fn: Callable[[Column, Column, Column, Column], Column],
) -> Column:
    """Apply ``map_fn(value, start, text_before, text_after)`` to every match, in time linear in the text length."""

    def map_matches(values: Column, gaps: Column) -> Column:
        ends = prefix_sums(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
        )
        return F.transform(
            ends,
            lambda end, i: map_fn(
                values[i], end - F.length(values[i]), gaps[i], gaps[i + 1]
            ),
        )

    def split_and_map(values: Column) -> Column:
        return let(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: map_matches(values, gaps),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), split_and_map)


def _rule_spans(text: Column) -> Column:
    def find_spans(rule: Rule) -> Column:
        def build_span(value: Column, start: Column, *_: Column) -> Column:
            span = _span(
                F.lit(rule.kind), start, start + F.length(value), F.lit(1.0), F.lit(0)
            )
            return F.when(rule.valid(value), span)

        return F.array_compact(_matches(text, rule.pattern, build_span))

    return F.concat(*map(find_spans, RULES))


def _extract_mentions(text: Column, config: BootstrapConfig) -> Column:
    """Extract identifier-like strings: ``start``, ``end``, ``instance`` (a hash), ``patterns`` and a seed's ``kind``."""

    def classify_by_rule(value: Column, rule: Rule) -> Column:
        matches = F.regexp_extract_all(value, F.lit(rule.pattern), 0)
        return F.when(F.exists(matches, lambda match: rule.valid(match)), rule.kind)

    def build_patterns(left: Column, right: Column) -> Column:
        slot, space = F.lit("_"), F.lit(" ")
        left_unigram = F.concat(F.get(left, 0), space, slot)
        right_unigram = F.concat(slot, space, F.get(right, 0))
        bigrams = [
            F.concat(F.get(left, 1), space, left_unigram),
            F.concat(right_unigram, space, F.get(right, 1)),
        ]
        return F.array_compact(F.array(left_unigram, right_unigram, *bigrams))

    def build_mention(
        match: Column, start: Column, before: Column, after: Column
    ) -> Column:
        value = F.rtrim(match, F.lit("._/-"))
        width = F.lit(CONTEXT_CHARACTERS)
        context = F.array(
            F.reverse(_context_words(F.right(before, width))),
            _context_words(F.left(after, width)),
        )
        mention = F.struct(
            start.alias("start"),
            (start + F.length(value)).alias("end"),
            F.xxhash64(value).alias("instance"),
            let(context, lambda words: build_patterns(words[0], words[1])).alias(
                "patterns"
            ),
            F.coalesce(*(classify_by_rule(value, rule) for rule in RULES)).alias(
                "kind"
            ),
        )
        return F.when(F.length(value) >= config.min_characters, mention)

    return F.array_compact(_matches(text, IDENTIFIER, build_mention))


def _context_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(CONTEXT_WORD), 0)


def _span(*fields: Column) -> Column:
    return F.struct(
        *(
            value.alias(name)
            for name, value in zip(
                ("kind", "start", "end", "confidence", "step"), fields
            )
        )
    )


def _sort_by_kind(spans: Column) -> Column:
    kinds = F.array(*(F.lit(rule.kind) for rule in RULES))
    ranked = F.transform(
        spans,
        lambda span: F.struct(
            F.array_position(kinds, span["kind"]), span.alias("span")
        ),
    )
    return F.sort_array(ranked)["span"]


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Overlapping spans are merged and use the first span's placeholder."""

    def replace_spans(
        utf32_text: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_start = (4 * start + 1).cast("int")
            n_bytes = (4 * (end - start)).cast("int")
            return F.decode(F.substring(utf32_text, byte_start, n_bytes), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(sorted_spans, build_segment),
            slice_text(F.array_max(max_ends), F.length(text)),
        )

    def redact_sorted(sorted_spans: Column) -> Column:
        max_ends = prefix_sums(sorted_spans["end"], F.greatest)
        encoded = F.struct(
            F.encode(text, "UTF-32").alias("text"), max_ends.alias("ends")
        )
        return let(
            encoded,
            lambda fields: replace_spans(fields["text"], sorted_spans, fields["ends"]),
        )

    by_start = F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return let(F.sort_array(by_start), redact_sorted)
