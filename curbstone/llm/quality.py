"""Quality filtering: per-document text metrics and per-host boilerplate line detection."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.functions.arrays import let
from curbstone.llm.columns import (
    WORD,
    pack_and_join,
    document_key,
    null_safe_key,
    or_empty,
    unpack,
    split_words,
)
from curbstone.operators.counting import count_by
from curbstone.operators.lookup import lookup_join
from curbstone.sources.scratch import materialize

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

_HOST_LINE_KEYS = ["home", "line"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document filtering and boilerplate detection.

    Attributes:
        min_words: minimum word count of a document, both before and after boilerplate removal.
        max_repeat_percent: maximum percentage of a document's words that fall in repeated 5-grams.
        max_line_docs: a line must appear in more than this many of a host's documents to be boilerplate.
        max_line_share: the line must also appear in more than this fraction of the host's documents. Disabled by
            default, so that the threshold does not grow with host size.
        min_share_left: minimum fraction of a document's words that must remain after boilerplate removal.
        host: name of the column that identifies a document's host.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_docs: int = 5
    max_line_share: float = 0.0
    min_share_left: float = 0.2
    host: str = "source"


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics and a pass/fail result for each row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (too short or too repetitive), ``kept`` (passes the base rules and has enough words after
    cleaning), ``n_boilerplate_lines``, ``n_words_left`` and ``clean_text`` (the text with boilerplate removed).

    Exact duplicates count as one document, assigned to the host of the smallest ID. They therefore don't inflate
    line frequencies, and they are cleaned identically, so they can still be deduplicated afterwards.
    Near-duplicates count separately, but a representative is preserved: if most documents containing a line would
    have too few words left, the first valid one keeps all such lines and loses only its other boilerplate.

    Null text is treated as empty and therefore fails. A null host is treated as its own host. IDs may be null
    (sorted last) or duplicated, with ties broken by host. Long texts are not truncated, other columns are ignored,
    and empty input produces empty output.
    """
    assessed = _apply_quality_rules(
        docs.select(*dict.fromkeys(["doc_id", "text", rules.host])), rules
    )
    return assessed.select("row.doc_id", *assessed.columns[1:])


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with boilerplate lines removed and other columns unchanged."""
    return unpack(_apply_quality_rules(docs, rules).where("kept"), F.col("clean_text"))


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    texts = materialize(_deduplicate_texts(docs, rules))
    frequent = materialize(_find_frequent_lines(texts, rules))
    lines = texts.select("key", "home", F.inline("lines"))
    candidates = materialize(
        lookup_join(lines, frequent, _HOST_LINE_KEYS, usage=frequent).where(
            F.col("n").isNotNull()
        )
    )
    boilerplate = candidates.join(
        _find_exempt_lines(texts, candidates, rules), ["key", "position"], "left_anti"
    )
    removed = boilerplate.groupBy("key").agg(
        F.collect_list("position").alias("removed"), F.sum("words").alias("lost")
    )
    rows = pack_and_join(
        docs,
        _text_key(),
        materialize(texts.drop("first", "home", "lines").join(removed, "key", "left")),
    )

    n_words_left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    return rows.select(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        _fails_base_rules(rules).alias("base_failed"),
        (
            ~_fails_base_rules(rules) & ~_has_too_few_words_left(n_words_left, rules)
        ).alias("kept"),
        F.coalesce(F.array_size("removed"), F.lit(0))
        .cast("long")
        .alias("n_boilerplate_lines"),
        n_words_left.alias("n_words_left"),
        _remove_lines(or_empty("row.text"), F.col("removed")).alias("clean_text"),
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = F.col("n_words")
    return (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )


def _has_too_few_words_left(n_words_left: Column, rules: QualityRules) -> Column:
    return (n_words_left < rules.min_words) | (
        n_words_left < rules.min_share_left * F.col("n_words")
    )


def _text_key() -> Column:
    """Build a join key from two text hashes, since one would collide across billions of texts and mix up results."""
    text = or_empty("text")
    return F.struct(
        F.xxhash64(text).alias("hash"), F.crc32(text.cast("binary")).alias("checksum")
    )


def _deduplicate_texts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return one row per distinct text.

    Each row has ``key``, ``n`` (row count), ``first`` (smallest document key), ``home`` (host), ``lines`` and metrics.
    """
    text, host = or_empty("text"), F.col("host")
    hashed = docs.select(
        _text_key().alias("key"),
        document_key().alias("document"),
        null_safe_key(rules.host).alias("host"),
        _hash_lines(text).alias("lines"),
        let(split_words(text), lambda words: _quality_metrics(text, words)).alias(
            "measures"
        ),
    )
    texts = hashed.groupBy("key").agg(
        F.count("*").alias("n"),
        F.min("document").alias("first"),
        F.min_by(host, F.struct("document", host)).alias("home"),
        F.any_value("lines").alias("lines"),
        F.any_value("measures").alias("measures"),
    )
    return texts.select("key", "n", "first", "home", "lines", "measures.*")


def _find_frequent_lines(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each host (``home``) and ``line`` whose document frequency ``n`` exceeds the thresholds."""
    # Append a null sentinel line to every text, so its count gives the number of texts per host.
    hashes = F.array_append(F.array_distinct("lines.line"), F.lit(None).cast("long"))
    lines = texts.select("home", F.explode(hashes).alias("line"))
    frequent = count_by(lines, _HOST_LINE_KEYS).where(F.col("n") > rules.max_line_docs)
    if rules.max_line_share:
        frequent = materialize(frequent)
        host_sizes = frequent.where(F.col("line").isNull()).select(
            "home", F.col("n").alias("host_n")
        )
        frequent = lookup_join(frequent, host_sizes, ["home"]).where(
            F.col("n") > rules.max_line_share * F.col("host_n")
        )
    return frequent.where(F.col("line").isNotNull()).select(*_HOST_LINE_KEYS, "n")


def _find_exempt_lines(
    texts: DataFrame, candidates: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return ``key`` and ``position`` of the candidate lines to keep so that near-duplicates are not all dropped.

    True boilerplate surrounds other content. A frequent line is a *body* line instead if most texts containing it
    would have too few words left after cleaning. Among those texts that pass once their body lines are restored,
    the first to contain each such line keeps all of its body lines.
    """
    n_words_left = F.col("left")
    removed_counts = candidates.groupBy("key").agg(F.sum("words").alias("lost"))
    cleaned = texts.join(removed_counts, "key").withColumn(
        "left", F.col("n_words") - F.col("lost")
    )
    too_short = cleaned.where(_has_too_few_words_left(n_words_left, rules)).withColumn(
        "failed", _fails_base_rules(rules)
    )
    lines = materialize(
        candidates.join(
            too_short.select("key", "first", "n_words", "left", "failed"), "key"
        )
    )

    line_counts = lines.groupBy(*_HOST_LINE_KEYS, "n").agg(
        F.count_distinct("key").alias("n_depleted")
    )
    body_keys = materialize(line_counts.where(2 * F.col("n_depleted") > F.col("n")))
    flagged = lookup_join(
        lines.where(~F.col("failed")),
        body_keys.drop("n"),
        _HOST_LINE_KEYS,
        usage=line_counts,
    )
    body_lines = flagged.where(F.col("n_depleted").isNotNull())
    restored = body_lines.groupBy("key", "first", "home", "n_words", "left").agg(
        F.sum("words").alias("regained"), F.collect_set("line").alias("lines")
    )
    valid = restored.where(
        ~_has_too_few_words_left(n_words_left + F.col("regained"), rules)
    ).withColumn("line", F.explode("lines"))
    representatives = valid.groupBy(*_HOST_LINE_KEYS).agg(
        F.min_by("key", "first").alias("key")
    )
    return body_lines.join(representatives, "key", "left_semi").select(
        "key", "position"
    )


def _hash_lines(text: Column) -> Column:
    """Return ``position``, ``words`` (word count) and ``line`` (a hash) for each non-blank line.

    Case, whitespace and numbers are normalized before hashing.
    """

    def hash_line(line: Column, position: Column) -> Column:
        n_words = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
        line_struct = F.struct(
            position.alias("position"),
            n_words.alias("words"),
            F.xxhash64(line).alias("line"),
        )
        return F.when(line != "", line_struct)

    normalized = F.regexp_replace(
        F.lower(text), r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]", " "
    )
    lines = F.split(F.regexp_replace(normalized, "[0-9]+", "0"), "\n")
    return F.array_compact(
        F.transform(F.transform(lines, lambda line: F.trim(line)), hash_line)
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(F.transform(remaining_positions, lambda i: lines[i]), "\n")

    return F.when(positions.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining)
    )


def _quality_metrics(text: Column, words: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": let(
            lines,
            lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank)),
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Most texts have none, so check hashes first to avoid a sort."""
    n_ngrams = F.size(words) - REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(0), n_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["text"] == F.get(sorted_ngrams, i - 1)["text"]) | (
                ngram["text"] == F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        gains = F.transform(
            dup_starts,
            lambda start, i: F.least(
                start - F.get(dup_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    hashes = F.transform(starts, lambda i: F.xxhash64(*get_ngram(i)))
    ngrams = F.transform(
        starts,
        lambda i: F.struct(
            F.concat_ws(" ", *get_ngram(i)).alias("text"), i.alias("start")
        ),
    )
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )
