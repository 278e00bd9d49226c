"""Line-level cleaning: remove non-prose lines, then reject documents that lose too much text.

All rules are row-level Spark SQL expressions, so no shuffle is needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    exists,
    flatten,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from lossbook.llm.columns import (
    WORD_PATTERN,
    let,
    null_to_empty,
    shingles,
    window_starts,
    with_struct_fields,
)

# Lowercase phrases found in legal, consent and placeholder notices.
BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
)
# Lowercase link and button labels.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
RULES = ("boilerplate", "navigation", "punctuation")

_MENU_SEPARATOR_PATTERN = r"[|›•·]| [>»/] "
_PUNCTUATION_RUN_PATTERN = r"[!?#*$%&@^~=<>]{2,}"
_COMPLETE_SENTENCES_PATTERN = r"""(?s)^.*(?:[.!?…؟।]["'”’»)\]]*(?=\s|$)|[。！？]|:$)"""
_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class LineRules:
    """Thresholds and phrase lists for filtering lines and documents."""

    # Reject a document if more than this fraction of the characters on its lines is removed.
    max_lost_share: float = 0.5
    # Longer lines are treated as prose, even if they contain a listed phrase.
    max_notice_chars: int = 200
    # A line with separators is a menu when its items average at most this many words.
    max_menu_item_words: int = 3
    # Maximum ratio of punctuation runs, such as "!!" or "$$$", to words in a line.
    max_marked_word_share: float = 0.3
    # Minimum fraction of a line's characters that must be in complete sentences.
    min_finished_share: float = 0.5
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS


def clean_lines(
    docs: DataFrame, rules: LineRules = LineRules(), text_col: str = "text"
) -> DataFrame:
    """Remove lines that fail a rule and flag documents that lose too much text.

    Adds ``clean_text``, per-rule counts of removed lines (``n_boilerplate_lines``,
    ``n_navigation_lines``, ``n_punctuation_lines``; only a line's first failed rule counts),
    ``lost_share`` and ``kept``. Blank lines are preserved, and ``max_lost_share`` is inclusive. A
    null, empty or blank text has a ``lost_share`` of 1 and is rejected. Each row is evaluated
    independently, regardless of length. Existing output columns are overwritten.
    """

    def check_line(line: Column) -> Column:
        return struct(
            line.alias("line"), _first_failed_rule(line, rules).alias("failed")
        )

    def summarize(lines: Column) -> Column:
        valid_lines = F.filter(lines, lambda result: result["failed"].isNull())["line"]
        lost_share = 1 - coalesce(
            try_divide(_char_count(valid_lines), _char_count(lines["line"])), lit(0.0)
        )
        return struct(
            array_join(valid_lines, "\n").alias("clean_text"),
            *(
                _count_occurrences(lines["failed"], rule).alias(f"n_{rule}_lines")
                for rule in RULES
            ),
            lost_share.alias("lost_share"),
        )

    cleaned = with_struct_fields(
        docs,
        let(transform(split(null_to_empty(text_col), "\n"), check_line), summarize),
    )
    return cleaned.withColumn("kept", col("lost_share") <= rules.max_lost_share)


def with_text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add document-level text statistics, all 0 for a null or empty text.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
    duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated trigram).
    Existing output columns are overwritten.
    """
    text = null_to_empty(text_col)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_words_in_repeated_ngrams(words, 3),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return with_struct_fields(
        docs, let(regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_counts)
    )


def _first_failed_rule(line: Column, rules: LineRules) -> Column:
    """Return the name of the first rule that the line fails, or null."""

    def first_failure(trimmed: Column) -> Column:
        return (
            when(trimmed == "", None)
            .when(_is_boilerplate(trimmed, rules), "boilerplate")
            .when(_is_navigation(trimmed, rules), "navigation")
            .when(_is_badly_punctuated(trimmed, rules), "punctuation")
        )

    return let(_trim_whitespace(line), first_failure)


def _is_boilerplate(line: Column, rules: LineRules) -> Column:
    phrases = lit(list(rules.boilerplate_phrases)).cast("array<string>")
    has_phrase = let(
        lower(line), lambda lowered: exists(phrases, lambda p: lowered.contains(p))
    )
    return (length(line) <= rules.max_notice_chars) & has_phrase


def _is_navigation(line: Column, rules: LineRules) -> Column:
    def is_menu(n_items: Column) -> Column:
        return (n_items > 2) & (
            _word_count(line) - (n_items - 1) <= n_items * rules.max_menu_item_words
        )

    label = lower(btrim(line, lit(" .…!:<>«»[]")))
    is_label = (length(line) <= rules.max_notice_chars) & label.isin(
        *rules.navigation_labels
    )
    return is_label | let(regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)) + 1, is_menu)


def _is_badly_punctuated(line: Column, rules: LineRules) -> Column:
    def has_excess_punctuation(n_runs: Column) -> Column:
        return (n_runs > 0) & (n_runs > _word_count(line) * rules.max_marked_word_share)

    sentence_chars = length(regexp_extract(line, _COMPLETE_SENTENCES_PATTERN, 0))
    is_incomplete = sentence_chars < length(line) * rules.min_finished_share
    return is_incomplete | let(
        regexp_count(line, lit(_PUNCTUATION_RUN_PATTERN)), has_excess_punctuation
    )


def _count_words_in_repeated_ngrams(words: Column, n: int) -> Column:
    """Count words in repeated n-grams. Sorting makes repeats adjacent, avoiding quadratic time."""

    def count_covered_words(ngrams: Column) -> Column:
        duplicate_indices = F.filter(
            window_starts(ngrams, 2), lambda i: ngrams[i]["run"] == ngrams[i - 1]["run"]
        )
        positions = transform(
            duplicate_indices,
            lambda i: array(
                *(
                    ngrams[j]["start"] + offset
                    for j in (i - 1, i)
                    for offset in range(n)
                )
            ),
        )
        return size(array_distinct(flatten(positions)))

    indexed_ngrams = transform(
        shingles(words, n),
        lambda ngram, i: struct(ngram.alias("run"), i.alias("start")),
    )
    return let(sort_array(indexed_ngrams), count_covered_words)


def _trim_whitespace(line: Column) -> Column:
    return regexp_extract(line, r"(?s)\S(?:.*\S)?", 0)


def _word_count(line: Column) -> Column:
    return regexp_count(line, lit(WORD_PATTERN))


def _char_count(lines: Column) -> Column:
    return length(concat_ws("", F.filter(lines, lambda line: line.rlike(WORD_PATTERN))))


def _count_occurrences(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target)).cast("long")
