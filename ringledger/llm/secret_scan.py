"""Detect credentials in text with regexes and a randomness score. Runs no Python on executors.

Regexes match well-known credential formats. Other long tokens are scored with two character-level
Markov chains, one trained on random strings and one on ordinary words and identifiers.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    base64,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    inline,
    instr,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from ringledger.llm.columns import (
    eval_once,
    find_matches,
    cumulative_max,
    cumulative_sum,
)
from ringledger.llm.frames import bounded_sample

SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT_PREFIX_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_ASSIGNMENT_PATTERN = _ASSIGNMENT_PREFIX_PATTERN + "[A-Za-z0-9+/_.=-]+"
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"

# Valid token characters. The Markov chains have one state per character, plus a start state.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
_N_STATES = len(ALPHABET) + 1

# Common source code words, so that identifiers score as ordinary even if the corpus has no code.
_CODE_WORDS = """
    abstract account adapter application array async attribute background buffer build cache
    callback check child class client column component config connection context controller count
    create current data default delete display document element enabled error event exception
    execute factory field file filter format function get global group handler header helper http
    image index initialize input instance item java job json key label length library list load
    local manager map max message method module name network node number object offset option
    output package page parameter parse path position private process project property provider
    public python query queue read request resource response result return schema service session
    set settings size source start status stream string sync system table target task test thread
    timeout type update user util validate value version view width window worker wrapper write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log probability ratios, random versus ordinary, for each character transition."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio in nats: positive if random, negative if ordinary."""
        # A single string literal keeps the plan small. Spark constant-folds it into an array once.
        serialized = ",".join(f"{ratio:.3f}" for ratio in self.log_ratios)
        lookup = split(lit(serialized), ",").cast("array<double>")
        return aggregate(_transitions(token), lit(0.0), lambda acc, i: acc + lookup[i])


def _transitions(token: Column) -> Column:
    """Return a token's state transitions, each encoded as ``state * _N_STATES + next_state``."""

    def encode_transitions(states: Column) -> Column:
        return transform(
            states, lambda x, i: coalesce(get(states, i - 1), lit(0)) * _N_STATES + x
        )

    return eval_once(
        transform(split(token, ""), lambda x: instr(lit(ALPHABET), x)),
        encode_transitions,
    )


def train_randomness_model(
    samples: DataFrame, smoothing: float = 0.5
) -> RandomnessModel:
    """Fit both Markov chains on rows of ``token`` and ``is_random``, skipping rows with a null."""
    transitions = samples.select(
        "is_random", explode(_transitions(col("token"))).alias("step")
    )
    count_rows = transitions.dropna().groupBy("is_random", "step").count().collect()
    counts = Counter(
        {(is_random, transition): count for is_random, transition, count in count_rows}
    )

    def compute_log_probs(is_random: bool, state: int) -> list[float]:
        row = [
            counts[is_random, state * _N_STATES + next_state] + smoothing
            for next_state in range(_N_STATES)
        ]
        return [math.log(count / sum(row)) for count in row]

    rows = (
        zip(compute_log_probs(True, state), compute_log_probs(False, state))
        for state in range(_N_STATES)
    )
    return RandomnessModel(
        tuple(random - ordinary for row in rows for random, ordinary in row)
    )


def generate_labelled_samples(
    docs: DataFrame, max_docs: int = 500, max_phrases: int = 20_000
) -> DataFrame:
    """Generate synthetic training data for use when no labelled secrets are available.

    Up to ``max_phrases`` three-word phrases from up to ``max_docs`` documents, plus
    ``max_phrases // 2`` built from programming words, are formatted as identifiers and labelled
    ordinary. A hash of each phrase, encoded in a common key alphabet, is labelled random.
    """
    sampled_ids = broadcast(bounded_sample(docs.select("doc_id"), max_docs))
    matches = find_matches(col("text"), "(?<![A-Za-z])[A-Za-z]++ [A-Za-z]++ [A-Za-z]+")
    doc_phrases = docs.join(sampled_ids, "doc_id", "left_semi").select(
        explode(matches).alias("phrase")
    )
    words = (_pick_by_hash(lit(_CODE_WORDS), col("id"), lit(i)) for i in range(3))
    code_phrases = docs.sparkSession.range(max_phrases // 2).select(
        concat_ws(" ", *words)
    )
    phrases = bounded_sample(doc_phrases.distinct(), max_phrases).union(code_phrases)

    def label_token(token: Column, is_random: bool) -> Column:
        return struct(token.alias("token"), lit(is_random).alias("is_random"))

    phrase = lower("phrase")
    samples = array(
        label_token(_synthesize_identifier(phrase), False),
        label_token(_synthesize_key(phrase), True),
    )
    return phrases.select(inline(samples))


def _pick_by_hash(choices: Column, *seeds: Column) -> Column:
    return eval_once(choices, lambda x: x[pmod(F.hash(*seeds), size(x))])


def _synthesize_identifier(phrase: Column) -> Column:
    cased = _pick_by_hash(
        array(phrase, phrase, initcap(phrase), upper(phrase)), phrase, lit(1)
    )
    suffixes = lit(
        ["", "", "", "", "", "", "", "", " 2", " v1", " 64", " 2019", " 2024 03 15"]
    )
    separator = _pick_by_hash(lit(["", "", "_", "-", "/"]), phrase, lit(2))
    return replace(concat(cased, _pick_by_hash(suffixes, phrase)), lit(" "), separator)


def _synthesize_key(phrase: Column) -> Column:
    hex_key = sha2(phrase, 256)
    base64_key = left(base64(unhex(hex_key)), lit(40))
    alnum_key = translate(base64_key, "+/", "")
    single_case_keys = [
        to_case(left(x, lit(24)))
        for x in (hex_key, alnum_key)
        for to_case in (lower, upper)
    ]
    return _pick_by_hash(
        array(
            base64_key, translate(base64_key, "+/", "-_"), alnum_key, *single_case_keys
        ),
        phrase,
    )


def find_secret_spans(
    text: Column,
    model: RandomnessModel,
    min_length: int = 16,
    min_log_ratio: float = 10.0,
    whole_assignments: bool = False,
) -> Column:
    """Return the secrets in a text as an array of ``kind``, ``start`` and ``end``, in code points.

    - ``assign``: a value of six or more characters assigned to a password, secret, token or key.
      With ``whole_assignments`` the span starts at that name instead of at the value.
    - ``access``: a cloud access key id.
    - ``hex``: 24 or more lower-case hexadecimal digits.
    - ``random``: a token of at least ``min_length`` characters that contains a letter, is not
      covered by another span, and has a log-likelihood ratio of at least ``min_log_ratio`` nats.

    Spans of different kinds may overlap. They are sorted by start, then by kind in the order above.
    Null text yields an empty array. The expression depends only on the text, so other columns and
    duplicate rows do not affect it.
    """

    def is_long_enough(span: Column) -> Column:
        return length(span.token) >= _MIN_ASSIGNED_LENGTH

    def is_random(span: Column) -> Column:
        log_ratio = model.log_likelihood_ratio(span.token)
        return span.token.rlike("[A-Za-z]") & (log_ratio >= min_log_ratio)

    text = coalesce(text, lit(""))
    assignments = _find_pattern_spans(
        text,
        "assign",
        _ASSIGNMENT_PATTERN,
        _ASSIGNMENT_PREFIX_PATTERN,
        whole=whole_assignments,
    )
    spans = concat(
        F.filter(assignments, is_long_enough),
        _find_pattern_spans(text, "access", _ACCESS_KEY_PATTERN),
        _find_pattern_spans(text, "hex", _HEX_PATTERN),
        F.filter(
            _find_pattern_spans(text, "random", f"[A-Za-z0-9+/_-]{{{min_length},}}"),
            is_random,
        ),
    )

    def to_output_span(span: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span.rank].alias("kind")
        return struct(kind, span.start.alias("start"), span.end.alias("end"))

    return transform(eval_once(sort_array(spans), _drop_covered_tokens), to_output_span)


def _find_pattern_spans(
    text: Column, kind: str, pattern: str, prefix_pattern: str = "", whole: bool = False
) -> Column:
    """Return each match of ``pattern`` and its offsets, stripping any leading ``prefix_pattern``.

    If ``whole`` is true, the offsets include the stripped prefix.
    """

    def build_span(match: Column, end: Column) -> Column:
        token = (
            regexp_replace(match, f"^{prefix_pattern}", "") if prefix_pattern else match
        )
        rank = lit(SECRET_KINDS.index(kind)).alias("rank")
        start = (end - length(match if whole else token)).alias("start")
        return struct(start, rank, end.alias("end"), token.alias("token"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = cumulative_sum(
            zip_with(gaps, matches, lambda gap, x: length(gap) + length(x))
        )
        return when(size(matches) > 0, zip_with(matches, ends, build_span)).otherwise(
            array()
        )

    return eval_once(find_matches(text, pattern), locate_matches)


def _drop_covered_tokens(spans: Column) -> Column:
    """Drop random tokens that are contained in a pattern match.

    The spans are sorted, so a token is covered if an earlier match ends at or after its end.
    """

    def is_pattern_match(span: Column) -> Column:
        return span.rank < SECRET_KINDS.index("random")

    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: is_pattern_match(span) | (max_ends[i] < span.end)
        )

    ends = transform(
        spans, lambda span: when(is_pattern_match(span), span.end).otherwise(0)
    )
    return eval_once(cumulative_max(ends), filter_spans)
