"""Pseudonymize personal data with synthetic values of the same kind. Runs no Python on executors.

Unlike placeholders, surrogates keep the text natural to read and to train on. Across a corpus,
entities map to surrogates one-to-one, and no surrogate equals a real value of the same kind
in that corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    explode,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    lpad,
    min_by,
    monotonically_increasing_id,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from ringledger.llm import person_names
from ringledger.llm.columns import eval_once
from ringledger.llm.frames import stage
from ringledger.llm.personal_data import (
    has_mentions,
    extract_mentions,
    apply_edits,
    format_like_mention,
)
from ringledger.operators.joins import union_by_name

# Number of candidate surrogates generated per entity in each pass.
_N_CANDIDATES = 6
_DIGITS = "0123456789"


def replace_personal_data(
    docs: DataFrame, secret_key: str, count_as: str | None = None
) -> DataFrame:
    """Replace each mention that ``extract_mentions`` finds in ``text`` with a surrogate.

    Surrogates are derived from ``secret_key``, which appears in the query plan, so treat event logs
    as secret too. ``count_as`` names a column for the number of replacements.

    Rows without a mention, including those with null text, pass through without a shuffle.
    Duplicate rows are preserved, as are all other columns, regardless of their names or nulls.
    """
    rows = docs.select(struct("*").alias("row"))
    text = col("row.text")
    # Once staged, these row ids are stable across task retries.
    matched = rows.filter(has_mentions(text)).withColumn(
        "id", monotonically_increasing_id()
    )
    matched = stage(matched.withColumn("mentions", extract_mentions(text)))
    mentions = matched.select("id", explode("mentions").alias("mention"))
    mentions = mentions.select("*", "mention.kind", "mention.value")
    mentions = mentions.join(assign_surrogates(mentions, secret_key), ["kind", "value"])

    replacement = format_like_mention(col("mention"), col("surrogate")).alias(
        "spelling"
    )
    edits = mentions.select(
        "id", struct("mention.place", replacement).alias("edit")
    ).groupBy("id")
    edits = edits.agg(sort_array(collect_list("edit")).alias("edits"))
    edited = matched.join(edits, "id").select(
        col("row").withField("text", apply_edits(text, col("edits"))).alias("row"),
        size("edits").cast("long").alias("n_edits"),
    )
    result = union_by_name(
        edited, rows.filter(~has_mentions(text)).withColumn("n_edits", lit(0))
    )
    row = col("row").withField(count_as, col("n_edits")) if count_as else col("row")
    return result.select(inline(array(row)))


def assign_surrogates(entities: DataFrame, secret_key: str) -> DataFrame:
    """Assign one ``surrogate`` to each distinct ``kind`` and ``value``.

    A candidate is rejected if it is a real value or already assigned. When candidates collide, the
    earliest attempt wins. Unassigned entities are retried with a longer format, so even a format
    with a small value space eventually yields enough surrogates.
    """
    pending = stage(entities.select("kind", "value").distinct())
    reserved = [pending.select("kind", col("value").alias("surrogate"))]
    for pass_index in count():
        attempts = sequence(
            lit(pass_index * _N_CANDIDATES), lit((pass_index + 1) * _N_CANDIDATES - 1)
        )
        candidates = pending.withColumn("attempt", explode(attempts))
        candidates = candidates.withColumn(
            "surrogate", explode(array(_generate_candidate(secret_key, pass_index)))
        )
        available = candidates.join(
            union_by_name(*reserved), ["kind", "surrogate"], "left_anti"
        )
        first_attempt = F.min(struct("attempt", "value")).alias("first")
        deduplicated = (
            available.groupBy("kind", "surrogate")
            .agg(first_attempt)
            .select("kind", "surrogate", "first.*")
        )
        first_surrogate = min_by("surrogate", "attempt").alias("surrogate")
        reserved.append(
            stage(deduplicated.groupBy("kind", "value").agg(first_surrogate))
        )
        if reserved[-1].count() == pending.count():
            return union_by_name(*reserved[1:])
        pending = stage(pending.join(reserved[-1], ["kind", "value"], "left_anti"))


def _keyed_digest(secret_key: str, *parts: Column) -> Column:
    """Return a keyed SHA-256 digest that resists length-extension attacks."""
    return sha2(
        concat(lit(secret_key), sha2(concat_ws("\x1f", lit(secret_key), *parts), 256)),
        256,
    )


def _generate_candidate(secret_key: str, n_extra: int) -> Column:
    """Generate a surrogate for the row's ``value``, with ``n_extra`` more characters or syllables."""
    kind = col("kind")
    value = col("value")
    attempt = col("attempt")

    def generate_from_seed(seed: Column) -> Column:
        number = _scramble_characters(concat(value, lit("0" * n_extra)), seed)
        leading_digit = when(value.startswith("0"), "0").otherwise(
            _pick("2345678", seed, -1)
        )
        surrogates_by_kind = {
            "email": _surrogate_email(value, seed, secret_key, n_extra),
            "ipv4": _surrogate_ipv4(value, seed, keep_widths=n_extra == 0),
            "ipv6": _surrogate_ipv6(value, seed, keep_widths=n_extra == 0),
            "iban": _with_iban_check(left(value, lit(2)), substr(number, lit(5))),
            "card": _with_luhn_check(
                concat(left(value, lit(1)), substr(number, lit(3)))
            ),
        }
        given_names = {
            gender: _pick(names, seed, 0)
            for gender, names in _given_names_in_script(value).items()
        }
        return coalesce(
            *(
                when(kind == kind_name, surrogate)
                for kind_name, surrogate in surrogates_by_kind.items()
            ),
            when(kind.isin("phone", "ssn"), overlay(number, leading_digit, 1)),
            *(
                when((kind == gender) & (attempt < _N_CANDIDATES // 2), given_name)
                for gender, given_name in given_names.items()
            ),
            _synthesize_name(kind, value, seed, 2 + n_extra),
        )

    return eval_once(
        _keyed_digest(secret_key, kind, value, attempt), generate_from_seed
    )


def _pick(choices: Column | Sequence[str], seed: Column, salt: Column | int) -> Column:
    """Select an array element or string character by hashing ``seed`` and ``salt``."""
    choices = split(lit(choices), "") if isinstance(choices, str) else choices
    return get(choices, pmod(F.hash(seed, lit(salt)), greatest(size(choices), lit(1))))


def _scramble_characters(value: Column, seed: Column) -> Column:
    """Replace digits with digits, vowels with vowels and other letters within the same script."""
    char_classes = {r"\d": _DIGITS}
    for script in person_names.SCRIPTS:
        char_classes |= {
            f"[{script.vowels}]": script.vowels,
            script.letters: script.consonants,
        }
    char_classes |= person_names.OTHER_LETTERS | {
        r"[\p{L}\p{N}]": person_names.SCRIPTS[-1].consonants
    }

    def replace_char(char: Column, index: Column) -> Column:
        alphabet = coalesce(
            *(
                when(char.rlike(pattern), choices)
                for pattern, choices in char_classes.items()
            ),
            char,
        )
        return eval_once(
            split(alphabet, ""), lambda choices: _pick(choices, seed, index)
        )

    return array_join(transform(split(value, ""), replace_char), "")


def _surrogate_email(
    value: Column, seed: Column, secret_key: str, n_extra: int
) -> Column:
    """Scramble an address, mapping each domain consistently and keeping its top-level domain."""
    local_part = concat(substring_index(value, "@", 1), lit("0" * n_extra))
    domain, tld = (regexp_extract(value, r"(@.*)(\.[^.]+)$", group) for group in (1, 2))
    new_domain = eval_once(
        _keyed_digest(secret_key, domain),
        lambda domain_seed: _scramble_characters(domain, domain_seed),
    )
    return concat(_scramble_characters(local_part, seed), new_domain, tld)


def _surrogate_ipv4(value: Column, seed: Column, keep_widths: bool) -> Column:
    def replace_octet(octet: Column, index: Column) -> Column:
        width = length(octet) if keep_widths else lit(0)
        min_value = lit([0, 1, 10, 100])[width]
        n_values = lit([256, 9, 90, 155])[width]
        return (min_value + pmod(F.hash(seed, index), n_values)).cast("string")

    return array_join(transform(split(value, r"\."), replace_octet), ".")


def _surrogate_ipv6(value: Column, seed: Column, keep_widths: bool) -> Column:
    def replace_hextet(hextet: Column, index: Column) -> Column:
        width = length(hextet) if keep_widths else when(hextet == "", 0).otherwise(4)
        return substring(seed, 4 * index + 1, width)

    return array_join(transform(split(value, ":"), replace_hextet), ":")


def _with_luhn_check(digits: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, _DIGITS, "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(digits), ""), to_luhn_term)
    total = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return concat(digits, pmod(-total, 10).cast("string"))


def _with_iban_check(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _given_names_in_script(value: Column) -> dict[str, Column]:
    """Return the known given names in the value's script, keyed by gender."""

    def filter_by_script(names: list[str], letter_pattern: str) -> Column:
        joined_names = lit(" ".join(names).lower())
        return when(
            value.rlike(letter_pattern),
            regexp_extract_all(joined_names, lit(f"{letter_pattern}+"), 0),
        )

    return {
        kind: coalesce(
            *(
                filter_by_script(names, script.letters)
                for script in person_names.SCRIPTS
            )
        )
        for kind, names in person_names.GIVEN_NAMES.items()
    }


def _synthesize_name(
    kind: Column, value: Column, seed: Column, n_syllables: int
) -> Column:
    """Build a name from syllables in the value's script (default Latin) and a gendered suffix."""

    def build_name(script: person_names.Script) -> Column:
        alphabets = [script.consonants, script.vowels] * n_syllables
        suffix = coalesce(
            *(
                when(kind == kind_name, getattr(script, kind_name))
                for kind_name in person_names.TITLES
            ),
            when(
                value.rlike(person_names.FEMALE_FAMILY_NAME_PATTERN),
                script.female_family_name,
            ),
            lit(script.family_name),
        )
        return concat(
            *(_pick(letters, seed, index) for index, letters in enumerate(alphabets)),
            suffix,
        )

    *non_latin, latin = person_names.SCRIPTS
    return coalesce(
        *(when(value.rlike(x.letters), build_name(x)) for x in non_latin),
        build_name(latin),
    )
