"""Document quality filtering with a small rule ensemble trained on text statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    right,
    size,
    split,
    struct,
    try_divide,
)

from ringledger.llm.columns import WORD_PATTERN, eval_once, find_matches
from ringledger.llm.frames import bounded_sample
from ringledger.llm.rule_ensemble import RuleEnsemble, fit_rules

_PUNCTUATION = r".,;:?'’\"()\-、。"


def _parse_text(text: Column) -> Column:
    """Build the struct of inputs shared by the statistics.

    ``marks`` is the text without lowercase or caseless letters, combining marks and whitespace.
    """
    return struct(
        length(text).alias("n_chars"),
        find_matches(text, WORD_PATTERN).alias("words"),
        array_remove(split(text, "\n"), "").alias("lines"),
        regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", "").alias("marks"),
    )


def _char_ratio(pattern: str) -> Callable[[Column], Column]:
    return lambda text: try_divide(regexp_count(text.marks, lit(pattern)), text.n_chars)


def _size_ratio(numerator: Column, denominator: Column) -> Column:
    return try_divide(size(numerator), size(denominator))


def _consecutive_duplicate_words(words: Column) -> Column:
    return F.filter(words, lambda word, index: word == get(words, index - 1))


def _lines_with_terminal_punctuation(lines: Column) -> Column:
    return F.filter(lines, lambda line: right(line, lit(1)).isin(*'.?"。'))


STATISTICS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: size(text.words),
    "chars_per_word": lambda text: try_divide(text.n_chars, size(text.words)),
    "words_per_line": lambda text: _size_ratio(text.words, text.lines),
    "distinct_word_share": lambda text: _size_ratio(
        array_distinct(text.words), text.words
    ),
    "stutter_share": lambda text: _size_ratio(
        _consecutive_duplicate_words(text.words), text.words
    ),
    "distinct_line_share": lambda text: _size_ratio(
        array_distinct(text.lines), text.lines
    ),
    "sentence_line_share": lambda text: _size_ratio(
        _lines_with_terminal_punctuation(text.lines), text.lines
    ),
    "capital_share": _char_ratio(r"\p{Lu}"),
    "digit_share": _char_ratio(r"\p{N}"),
    "punctuation_share": _char_ratio(f"[{_PUNCTUATION}]"),
    "symbol_share": _char_ratio(rf"[^\p{{L}}\p{{N}}{_PUNCTUATION}]"),
}


def compute_text_statistics(
    text: Column, names: Sequence[str] = tuple(STATISTICS)
) -> Column:
    """Return a struct of whole-text statistics. Null counts as empty; division by zero gives 0."""

    def build_struct(parsed: Column) -> Column:
        values = (
            coalesce(STATISTICS[name](parsed).cast("double"), lit(0.0))
            for name in names
        )
        return struct(*(value.alias(name) for name, value in zip(names, values)))

    return eval_once(_parse_text(coalesce(text, lit(""))), build_struct)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, **options
) -> RuleEnsemble:
    """Train a model to predict ``labels.quality`` (0 or 1) from ``text``, joining on ``doc_id``.

    At most ``max_labels`` labels are sampled by hash, and only their documents' statistics are
    collected to the driver. Null labels and labels with no document are skipped, and rows are
    deduplicated. With no labels, every text scores ``rule_ensemble.PRIOR``. ``options`` are
    forwarded to ``fit_rules``.
    """
    valid_labels = labels.select("doc_id", "quality").filter(col("quality").isin(0, 1))
    valid_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    examples = docs.select("doc_id", "text").join(
        broadcast(bounded_sample(valid_labels, max_labels)), "doc_id"
    )
    features = examples.select(
        "doc_id", "quality", compute_text_statistics(col("text")).alias("values")
    )
    deduplicated = features.groupBy("doc_id", "quality").agg(
        F.min("values").alias("values")
    )
    sample = deduplicated.select("doc_id", "quality", "values.*").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    statistics = {name: sample[name].to_numpy() for name in STATISTICS}
    return fit_rules(statistics, sample["quality"].to_numpy().astype(float), **options)


def quality_score(model: RuleEnsemble, text: Column) -> Column:
    """Return the probability of high quality, computing only the statistics the model uses."""
    return eval_once(compute_text_statistics(text, model.statistics), model.probability)


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = 0.7
) -> DataFrame:
    """Return rows whose ``text`` scores at least ``min_score``, unchanged and without a shuffle."""
    return docs.filter(quality_score(model, col("text")) >= min_score)
