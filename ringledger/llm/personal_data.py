"""Column expressions for detecting personal data (PII) in text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    initcap,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from ringledger.llm.columns import count_below, interleave, eval_once, find_matches
from ringledger.llm.person_names import GIVEN_NAMES, INTRODUCTIONS, TITLES

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_EMAIL_LOCAL_CHAR = r"[\p{L}\p{M}\p{N}._%+-]"

# Regex for each identifier kind. If several match the same text, the first takes precedence.
IDENTIFIER_PATTERNS = {
    "email": rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++@(?:[\p{{L}}\p{{N}}-]++\.){{1,20}}\p{{L}}{{2,}}",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "card": r"(?<!\d\.)\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d(?:[ .()-]{0,2}\d){7,14}",
}

# Identifier kinds in which spaces and punctuation are only formatting.
_NUMERIC_KINDS = ("iban", "card", "ssn", "phone")
_COUNTRY_CODE = r"^(?:\+?1(?=(?:\D*\d){10}$)|\+\d{1,3}(?=\D)|\+\d\d)"
_ALPHANUMERIC = "[A-Za-z0-9]"


def _regex_alternation(groups: Iterable[Iterable[str]]) -> str:
    return "|".join(word for words in groups for word in words)


def _with_word_boundaries(pattern: str) -> str:
    return rf"(?<![\p{{L}}\p{{N}}])(?:{pattern})(?![\p{{L}}\p{{N}}])"


# Use ASCII-only boundaries, since scripts written without spaces can directly adjoin an identifier.
_IDENTIFIER = rf"(?<!{_ALPHANUMERIC})(?:{'|'.join(IDENTIFIER_PATTERNS.values())})(?!{_ALPHANUMERIC})"
_NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{L}++(?:-\p{Lu}\p{L}++)?"
_FULL_NAME = r"(?=\p{Lu}\p{Ll})" + _with_word_boundaries(
    rf"(?:{_regex_alternation(TITLES.values())})\.? {_NAME}(?: {_NAME})?"
    rf"|({_regex_alternation(GIVEN_NAMES.values())}) (?!\1\b){_NAME}"
    rf"|(?<=(?iu:{'|'.join(INTRODUCTIONS)}) ){_NAME}(?: {_NAME})?"
)
_CANDIDATE = f"{_IDENTIFIER}|{_with_word_boundaries(_NAME)}"


def has_mentions(text: Column) -> Column:
    """Return whether the text contains an identifier or a person name; false for null."""
    has_identifier = text.rlike("[0-9@]") & text.rlike(_IDENTIFIER)
    return coalesce(has_identifier | text.rlike(_FULL_NAME), lit(False))


def extract_mentions(text: Column) -> Column:
    """Extract PII mentions as an array of ``(place, spelling, kind, value)`` structs.

    ``place`` is the candidate match index (see ``apply_edits``). ``value`` is normalized so that
    all spellings of an entity agree: it is lowercased, and numbers are stripped of formatting and
    phone country codes. A name is a known given name plus a family name, or whatever follows a
    title or an introduction. Each name part is a separate entity and is also matched on its own.
    """

    def find_mentions(names: Column) -> Column:
        def classify_candidate(spelling: Column, match_index: Column) -> Column:
            name_kind = eval_once(
                lower(spelling), lambda value: _lookup_name_kind(names, value)
            )
            identifier_kinds = (
                when(spelling.rlike(f"^(?:{x})$"), kind)
                for kind, x in IDENTIFIER_PATTERNS.items()
            )
            return eval_once(
                coalesce(name_kind, *identifier_kinds),
                lambda kind: _mention_struct(match_index, spelling, kind),
            )

        candidates = transform(find_matches(text, _CANDIDATE), classify_candidate)
        return F.filter(candidates, lambda candidate: candidate.kind.isNotNull())

    return eval_once(_extract_names(text), find_mentions)


def _extract_names(text: Column) -> Column:
    """Return the ``values`` and ``kinds`` of all name parts, sorted by value, then text order."""

    def with_index(part: Column, index: Column) -> Column:
        return struct(
            part.value.alias("value"), index.alias("at"), part.kind.alias("kind")
        )

    full_names = transform(
        array_distinct(find_matches(text, _FULL_NAME)), _split_full_name
    )
    parts = sort_array(
        transform(flatten(transform(full_names, _classify_name_parts)), with_index)
    )
    return eval_once(
        parts, lambda x: struct(x.value.alias("values"), x.kind.alias("kinds"))
    )


def _lookup_name_kind(names: Column, value: Column) -> Column:
    """Return a word's kind in the first full name containing it, or null if there is none."""

    def get_kind_at(index: Column) -> Column:
        return when(get(names["values"], index) == value, get(names.kinds, index))

    return when(
        size(names.kinds) > 0,
        eval_once(count_below(names["values"], value), get_kind_at),
    )


def _mention_struct(match_index: Column, spelling: Column, kind: Column) -> Column:
    national_number = when(kind == "phone", regexp_replace(spelling, _COUNTRY_CODE, ""))
    value = when(
        kind.isin(*_NUMERIC_KINDS),
        _keep_alphanumeric(coalesce(national_number, spelling)),
    )
    value = lower(value.otherwise(spelling)).alias("value")
    return struct(
        match_index.alias("place"),
        spelling.alias("spelling"),
        kind.alias("kind"),
        value,
    )


def _keep_alphanumeric(text: Column) -> Column:
    return array_join(find_matches(text, _ALPHANUMERIC), "")


def _split_full_name(full_name: Column) -> Column:
    return split(full_name, r"\.? ")


def _classify_word(word: Column, words_by_kind: Mapping[str, list[str]]) -> Column:
    return coalesce(
        *(when(word.isin(words), kind) for kind, words in words_by_kind.items())
    )


def _classify_name_parts(words: Column) -> Column:
    """Return the ``value`` and ``kind`` of each word in a full name, excluding the title."""
    title_kind = _classify_word(words[0], TITLES)

    def classify_part(word: Column, index: Column) -> Column:
        position_kind = when((index > 0) & (index == size(words) - 1), "family_name")
        kind = coalesce(
            position_kind,
            _classify_word(word, GIVEN_NAMES),
            title_kind,
            lit("given_name"),
        )
        return struct(lower(word).alias("value"), kind.alias("kind"))

    return F.filter(
        transform(words, classify_part),
        lambda _, index: (index > 0) | title_kind.isNull(),
    )


def format_like_mention(mention: Column, value: Column) -> Column:
    """Apply a mention's formatting and case to ``value``, preserving any phone country code."""
    spelling = mention.spelling
    alphanumerics = _keep_alphanumeric(mention.spelling)
    country_code = left(alphanumerics, length(alphanumerics) - length(mention.value))
    digits = split(concat(country_code, upper(value)), "")
    return (
        when(
            mention.kind.isin(*_NUMERIC_KINDS),
            interleave(split(spelling, _ALPHANUMERIC), digits),
        )
        .when(spelling == lower(spelling), value)
        .when(spelling == upper(spelling), upper(value))
        .otherwise(initcap(value))
    )


def apply_edits(text: Column, edits: Column) -> Column:
    """Apply ``edits``, a sorted array of ``(place, spelling)`` structs, to the text.

    ``place`` is the zero-based index of a candidate match and ``spelling`` is its replacement.
    """

    def align_to_matches(edits: Column) -> Column:
        def pad_with_nulls(edit: Column, index: Column) -> Column:
            n_skipped = edit.place - coalesce(get(edits, index - 1).place, lit(-1)) - 1
            return array_append(
                array_repeat(lit(None).cast("string"), n_skipped), edit.spelling
            )

        return flatten(transform(edits, pad_with_nulls))

    originals = find_matches(text, _CANDIDATE)
    replacements = eval_once(edits, align_to_matches)
    spellings = zip_with(originals, replacements, lambda old, new: coalesce(new, old))
    return interleave(split(text, _CANDIDATE), spellings)
