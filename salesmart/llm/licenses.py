"""Rule-based license detection, implemented as a single column expression with no shuffle.

Each text is tokenized once, and only rules whose keyword appears in it are evaluated. If any rule
matches, the text is rebuilt with an index before each word, so word positions can be parsed from
the matches. A single pass then drops matches suppressed by a higher-priority or longer match.
"""

import json
from collections.abc import Callable, Sequence
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_intersect,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    greatest,
    inline_outer,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from salesmart.functions.columns import column
from salesmart.llm.license_rules import CONFIDENCE, RULES, Priority, Rule

# Words consist of digits, lowercase letters and non-ASCII characters. Separators are listed
# individually so Java tests them with a bit set; ranges are 10x slower with eight tasks per JVM.
_SEPARATORS = (code for code in range(128) if chr(code) not in digits + ascii_lowercase)
WORD_PATTERN = "[^" + "".join(rf"\x{code:02X}" for code in _SEPARATORS) + "]+"

_WORD_INDEX_PATTERN = r"<[0-9]++>"
_RULES_SCHEMA = """array<struct<label: string, signature: string, priority: int,
    keyword: string, plain: string, numbered: string, place: int>>"""
_FINDINGS_SCHEMA = (
    "array<struct<label: string, first_word: int, last_word: int, confidence: double>>"
)
_OUTPUT_COLUMNS = ("n_words", "matches", "licenses")


def _build_patterns(rule: Rule) -> dict[str, str]:
    """Build a rule's regexes for plain (``mit license``) and indexed (``<0>mit<1>license<``) text."""
    pattern = rule.signature.replace("@", "").replace(" .. ", r"( [^<\x20]++){0,6}? ")
    pattern = pattern.replace("(", "(?:")
    return {
        "plain": pattern,
        "numbered": f"{_WORD_INDEX_PATTERN}(?:{pattern.replace(' ', _WORD_INDEX_PATTERN)})(?=<)",
    }


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating it once even if used repeatedly or inside a loop."""
    return transform(array(value), lambda x: func(x))[0]


def _build_rules_literal(rules: Sequence[Rule]) -> Column:
    rows = [
        rule._asdict()
        | _build_patterns(rule)
        | {"keyword": rule.keyword, "place": index}
        for index, rule in enumerate(rules)
    ]
    return from_json(lit(json.dumps(rows)), _RULES_SCHEMA)


def _find_rule_matches(rule: Column, indexed_text: Column) -> Column:
    def parse_match(match: Column) -> Column:
        first_word = regexp_extract(match, "^<([0-9]+)", 1).cast("int")
        last_word = regexp_extract(match, "<([0-9]+)>[^<]*+\\z", 1).cast("int")
        match_struct = struct(
            *(rule[name].alias(name) for name in Rule._fields),
            first_word.alias("first_word"),
            last_word.alias("last_word"),
        )
        sort_key = array(first_word, -rule.priority, -last_word, rule.place)
        return struct(sort_key.alias("order"), match_struct.alias("found"))

    return transform(regexp_extract_all(indexed_text, rule.numbered, 0), parse_match)


def _find_all_matches(words: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches, sorted by start, descending priority, descending length and rule order."""
    keywords = split(lit(" ".join(sorted({rule.keyword for rule in rules}))), " ")
    indexed_words = transform(
        words, lambda word, i: concat(lit("<"), i, lit(">"), word)
    )
    indexed_text = concat(array_join(indexed_words, ""), lit("<"))

    def filter_matching_rules(found_keywords: Column) -> Column:
        candidates = F.filter(
            _build_rules_literal(rules),
            lambda rule: array_contains(found_keywords, rule.keyword),
        )
        plain_text = array_join(words, " ")
        matched_rules = _evaluate_once(
            plain_text,
            lambda text: F.filter(candidates, lambda rule: rlike(text, rule.plain)),
        )
        return when(size(found_keywords) > 0, matched_rules)

    def extract_matches(matched_rules: Column) -> Column:
        rule_matches = _evaluate_once(
            indexed_text,
            lambda text: transform(
                matched_rules, lambda r: _find_rule_matches(r, text)
            ),
        )
        return when(
            size(matched_rules) > 0, sort_array(flatten(rule_matches)).found
        ).otherwise(array())

    return _evaluate_once(
        _evaluate_once(array_intersect(words, keywords), filter_matching_rules),
        extract_matches,
    )


def _resolve_licenses(matches: Column) -> Column:
    """Return the highest-confidence unsuppressed match for each label.

    A match is suppressed if it is contained in a match of equal or higher priority, or starts
    inside a match of higher priority. For each priority, the accumulator's ``reach`` field tracks
    the last word covered by an accepted match of at least that priority.
    """
    confidences = lit([CONFIDENCE[priority] for priority in Priority])

    def merge_match(acc: Column, match: Column) -> Column:
        is_contained = match.last_word <= get(acc.reach, match.priority)
        overlaps_higher_priority = match.first_word <= get(
            acc.reach, match.priority + 1
        )
        covered_ends = transform(
            acc.reach,
            lambda end, priority: greatest(
                end, when(priority <= match.priority, match.last_word)
            ),
        )
        confidence = get(confidences, match.priority)
        match_fields = (
            match[name].alias(name) for name in ("label", "first_word", "last_word")
        )
        finding = struct(*match_fields, confidence.alias("confidence"))
        same_label = F.filter(acc.found, lambda f: f.label == match.label)
        keep_existing = array_max(same_label.confidence) >= confidence
        other_labels = F.filter(acc.found, lambda f: f.label != match.label)
        findings = when(keep_existing, acc.found).otherwise(
            concat(other_labels, array(finding))
        )
        updated_acc = struct(covered_ends.alias("reach"), findings.alias("found"))
        return when(is_contained | overlaps_higher_priority, acc).otherwise(updated_acc)

    initial_ends = array_repeat(lit(-1), len(Priority) + 1)
    initial_acc = struct(
        initial_ends.alias("reach"), array().cast(_FINDINGS_SCHEMA).alias("found")
    )
    return sort_array(aggregate(matches, initial_acc, merge_match).found)


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, *, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``matches`` and ``licenses``, replacing existing columns with those names.

    ``matches`` lists every match of every rule with its zero-based first and last word index.
    ``licenses`` lists the earliest highest-confidence unsuppressed match for each label, sorted by
    label. Ties are broken by rule order. Null and empty texts yield zero words and two empty arrays.
    Each row is scanned in full and independently, so duplicate rows are preserved.
    """
    # Replace the Kelvin sign, the only non-ASCII character that lowercases to a letter in a-z.
    text = replace(coalesce(column(text_column), lit("")), lit("\u212a"), lit("\u0138"))

    def scan_words(words: Column) -> Column:
        def build_result(matches: Column) -> Column:
            values = size(words).cast("bigint"), matches, _resolve_licenses(matches)
            return struct(
                *(value.alias(name) for value, name in zip(values, _OUTPUT_COLUMNS))
            )

        return _evaluate_once(_find_all_matches(words, rules), build_result)

    words = array(regexp_extract_all(lower(text), lit(WORD_PATTERN), 0))
    passthrough_columns = [
        column(name) for name in docs.columns if name.lower() not in _OUTPUT_COLUMNS
    ]
    return docs.select(*passthrough_columns, inline_outer(transform(words, scan_words)))
