"""Geocode free text such as ``Springfield, Ill., USA``, ``USA Springfield`` or ``Springfeld IL``.

Most texts use full names and are resolved by a single lookup on their tokens. For the rest, every
n-gram is tried as the city through an equi-join with the gazetteer. The remaining tokens should
then match or abbreviate that entry's state and country, in any order. A text without a known city
falls back to the most important entry in its state, or else in its country.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    like,
    lit,
    lower,
    map_from_arrays,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from salesmart.geo.geocoding import select_best_entries
from salesmart.geo.spelling import fuzzy_match_names, filter_by_known_affixes
from salesmart.operators.joins import SALT_COLUMN, lookup, salt_hot_keys
from salesmart.operators.rows import union_by_name
from salesmart.operators.sieve import split_by_keys
from salesmart.runtime import materialize, get_shuffle_partitions

# Accented characters and their ASCII equivalents.
ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
UNACCENTED_CHARS = "aaaaaaceeeeiiiinoooooouuuuyy"
# Words that are commonly abbreviated in place names.
ABBREVIATIONS = {"saint": "st", "sainte": "ste", "fort": "ft", "mount": "mt"}
# Names and codes of countries that are not abbreviations of their English names.
COUNTRY_ALIASES = {
    "usa": "united states",
    "america": "united states",
    "gb": "united kingdom",
    "gbr": "united kingdom",
    "britain": "united kingdom",
    "de": "germany",
    "deu": "germany",
    "deutschland": "germany",
    "brasil": "brazil",
}
# City names that occur in many states and many texts skew the join, so they are salted across tasks.
TEXTS_PER_SALT = 200

_REGION_LEVELS = ("state", "country")
_LEVELS = ("city", *_REGION_LEVELS)
_MATCH_FIELDS = (
    "entry",
    "level",
    "edit_count",
    "state_matched",
    "country_matched",
    "unmatched_words",
)


def _map_word(word: Column, mapping: dict[str, str]) -> Column:
    map_column = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(map_column, word)


def _tokenize(text_column: str) -> Column:
    """Split into lowercase, unaccented tokens. Dots and apostrophes are removed; digits are delimiters."""
    normalized = translate(
        lower(coalesce(text_column, lit(""))), ACCENTED_CHARS + ".'’", UNACCENTED_CHARS
    )
    words = regexp_extract_all(normalized, lit(r"[\p{L}\p{M}]+"), 0)
    return transform(words, lambda word: coalesce(_map_word(word, ABBREVIATIONS), word))


def _match_exact_tokens(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the ``match`` that has exactly the same tokens as each text, in any order, or null."""

    def sorted_token_key(words: Column) -> Column:
        return array_join(sort_array(words), " ").alias("words")

    def build_variant(*parts: str) -> Column:
        match_flags = (
            (lit(part in parts) & (size(part) > 0)).alias(f"{part}_matched")
            for part in _REGION_LEVELS
        )
        return struct(
            sorted_token_key(concat(split("known", " "), *parts)), *match_flags
        )

    variants = array(
        build_variant(),
        build_variant("state"),
        build_variant("country"),
        build_variant(*_REGION_LEVELS),
    )
    best_matches = (
        entries.select("entry", "level", inline(variants))
        .withColumns({"edit_count": lit(0), "unmatched_words": lit(0)})
        .groupBy("words")
        .agg(F.max(struct(*_MATCH_FIELDS)).alias("match"))
    )
    return lookup(
        texts.select("text", sorted_token_key(_tokenize("text"))), best_matches, "words"
    ).drop("words")


def _score_word_match(word: Column, name_tokens: Column) -> Column:
    """Score 3 for an exact token, 2 for a prefix, alias or initials, 1 for a code like TX, else 0."""
    full_name = array_join(name_tokens, " ")
    initials = array_join(transform(name_tokens, lambda token: left(token, lit(1))), "")
    is_prefix = exists(name_tokens, lambda token: token.startswith(word))
    is_alias = _map_word(word, COUNTRY_ALIASES).eqNullSafe(full_name)
    is_code = (length(word) <= 3) & like(full_name, regexp_replace(word, "(.)", "$1%"))
    return (
        when(array_contains(name_tokens, word), 3)
        .when(is_prefix | is_alias | (word == initials), 2)
        .when(is_code, 1)
        .otherwise(0)
    )


def _generate_ngrams(texts: DataFrame, max_tokens: Column) -> DataFrame:
    """Return each n-gram of up to ``max_tokens`` tokens as ``asked``, and the other tokens as ``rest``."""
    words = col("words")
    start = col("start")
    count = col("count")
    max_count = least(col("longest"), size(words) - start + 1)
    return (
        texts.select(
            "text", _tokenize("text").alias("words"), max_tokens.alias("longest")
        )
        .select("*", posexplode(words).alias("position", "word"))
        .withColumn("start", col("position") + 1)
        .withColumn("count", explode(sequence(lit(1), max_count)))
        .select(
            "text",
            array_join(F.slice(words, start, count), " ").alias("asked"),
            concat(
                F.slice(words, 1, start - 1), F.slice(words, start + count, size(words))
            ),
        )
        .toDF("text", "asked", "rest")
    )


def _select_best_match(ngrams: DataFrame, entries: DataFrame) -> DataFrame:
    """Select each text's best candidate among those matching all tokens or their parent region."""
    ngrams, entries = salt_hot_keys(
        ngrams, entries, ["known"], spread_by="text", rows_per_salt=TEXTS_PER_SALT
    )
    candidates = ngrams.join(entries, ["known", SALT_COLUMN])

    def score_word(word: Column) -> Column:
        return struct(
            *(
                _score_word_match(word, col(level)).alias(level)
                for level in _REGION_LEVELS
            )
        )

    def matches_level(level: str, other_level: str) -> Column:
        return exists(
            "evidence",
            lambda scores: (scores[level] > 0) & (scores[level] >= scores[other_level]),
        )

    word_scores = transform(
        "evidence", lambda scores: greatest(scores.state, scores.country)
    )
    scored = candidates.withColumn(
        "evidence", transform("rest", score_word)
    ).withColumns(
        {
            "unmatched_words": size(F.filter(word_scores, lambda score: score == 0)),
            "strength": aggregate(word_scores, lit(0), lambda acc, x: acc + x),
            "state_matched": matches_level("state", other_level="country"),
            "country_matched": matches_level("country", other_level="state"),
        }
    )
    parent_matched = get(array("state_matched", "country_matched", lit(True)), "level")
    is_eligible = (col("unmatched_words") == 0) | parent_matched
    penalties = (-col(name) for name in ("level", "unmatched_words", "edit_count"))
    rank = struct(*penalties, "strength", "entry")
    best_match = max_by(struct(*_MATCH_FIELDS), when(is_eligible, rank))
    return (
        scored.groupBy("text")
        .agg(best_match.alias("match"))
        .where(col("match").isNotNull())
    )


def _build_region_entries(cities: DataFrame) -> DataFrame:
    """Return each state and country as a ``known`` name, with the best entry among its cities."""

    def aggregate_to_level(level: int) -> DataFrame:
        name, *parent_levels = group_columns = _LEVELS[level:]
        return (
            cities.groupBy(*group_columns)
            .agg(F.max("entry").alias("entry"))
            .withColumn("known", array_join(name, " "))
            .withColumns(
                {part: array() for part in _REGION_LEVELS if part not in parent_levels}
            )
            .withColumn("level", lit(level))
        )

    return (
        aggregate_to_level(1)
        .unionByName(aggregate_to_level(2))
        .where(col("known") != "")
    )


def geocode_free_text(
    df: DataFrame, text_column: str, gazetteer: DataFrame, characters_per_edit: int = 4
) -> DataFrame:
    """Add the best gazetteer match for ``text_column``, along with match quality columns.

    Candidates rank by fewest unmatched words, then fewest edits, state and country match score, and
    importance. Fuzzy matching runs only when there is no exact match, and allows one edit per
    ``characters_per_edit``, up to two. ``match_level`` indicates whether the text matched the entry's
    ``city``, or only its ``state`` or ``country``. Unmatched texts get nulls.
    """
    entries = select_best_entries(gazetteer).select(
        array_join(_tokenize("_city"), " ").alias("known"),
        _tokenize("_state").alias("state"),
        _tokenize("_country").alias("country"),
        "entry",
        lit(0).alias("level"),
    )
    entries = materialize(entries, "entries").where(col("known") != "")
    name_lengths = map(size, (split("known", " "), *_REGION_LEVELS))
    max_tokens = entries.agg(F.max(greatest(*name_lengths))).scalar()
    texts = df.select(col(text_column).alias("text")).distinct()
    texts = materialize(_match_exact_tokens(texts, entries), "texts")
    is_matched = col("match").isNotNull()

    def match_ngrams(
        ngrams: DataFrame, spellings: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Return the best match per text. Most n-grams match nothing, so filter before the shuffle."""
        filtered_ngrams, _ = split_by_keys(ngrams, spellings.select("asked"))
        resolved_ngrams = materialize(
            lookup(filtered_ngrams, spellings, "asked", "inner"), "word-runs"
        )
        return materialize(_select_best_match(resolved_ngrams, candidates), "matches")

    def match_exact(pending: DataFrame, candidates: DataFrame) -> DataFrame:
        spellings = candidates.selectExpr(
            "known AS asked", "known", "0 AS edit_count"
        ).distinct()
        return match_ngrams(
            _generate_ngrams(pending, max_tokens), spellings, candidates
        )

    def match_fuzzy(pending: DataFrame, max_edits: int) -> DataFrame:
        ngrams = _generate_ngrams(pending, max_tokens)
        query_names = materialize(ngrams.select("asked").distinct(), "asked-names")
        if max_edits > 1:
            query_names = materialize(
                filter_by_known_affixes(query_names, entries, max_edits), "asked-names"
            )
        spellings = fuzzy_match_names(query_names, entries, [], max_edits).where(
            col("edit_count") * characters_per_edit <= length("asked")
        )
        return match_ngrams(ngrams, materialize(spellings, "near-spellings"), entries)

    def exclude_matched(pending: DataFrame, matched: DataFrame) -> DataFrame:
        unmatched = pending.join(matched, "text", "left_anti")
        return materialize(
            unmatched.repartition(get_shuffle_partitions(unmatched), "text"),
            "pending-texts",
        )

    pending = texts.where(~is_matched).select("text")
    exact_matches = match_exact(pending, entries)
    pending = exclude_matched(pending, exact_matches)
    # Try one edit first: two yield far more candidates, and none outranks a complete one-edit match.
    one_edit_matches = match_fuzzy(pending, 1).where("match.unmatched_words = 0")
    pending = exclude_matched(pending, one_edit_matches)
    two_edit_matches = match_fuzzy(pending, 2)
    region_matches = match_exact(
        exclude_matched(pending, two_edit_matches), _build_region_entries(entries)
    )

    matches = union_by_name(
        [
            texts.where(is_matched),
            exact_matches,
            one_edit_matches,
            two_edit_matches,
            region_matches,
        ]
    ).select(
        col("text").alias(text_column),
        get(lit(list(_LEVELS)), "match.level").alias("match_level"),
        "match.entry.place_id",
        col("match.entry.city").alias("matched_city"),
        "match.entry.latitude",
        "match.entry.longitude",
        "match.edit_count",
        "match.state_matched",
        "match.country_matched",
        "match.unmatched_words",
    )
    return lookup(df, matches, text_column)
