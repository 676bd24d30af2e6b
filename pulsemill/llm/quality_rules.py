"""Heuristic quality rules as a short-circuit cascade of Spark expressions.

Each rule is timed and tried on a sample. The rules are then put in order of rejections per unit of
cost, and a document meets a rule only if it has passed all earlier ones. The order changes the work
and never the verdict. No text is shuffled, and none leaves the JVM.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    expr,
    get,
    java_method,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from pulsemill.llm.columns import array_total, let, sanitize_text
from pulsemill.llm.tables import with_struct_fields

SAMPLE_SIZE = 2_000

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_NGRAM_SIZE = 8

# A figure of one document, from its text and the array of its words.
Measure = Callable[[Column, Column], Column]


def n_words(text: Column, words: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return size(words).cast("long")


def word_chars(text: Column, words: Column) -> Column:
    """Code points in words."""
    return length(concat_ws("", words)).cast("long")


def n_symbols(text: Column, words: Column) -> Column:
    """Characters that mark up or decorate text."""
    return regexp_count(text, lit(_SYMBOL)).cast("long")


def n_dup_lines(text: Column, words: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    return let(_non_blank_lines(text), _n_copies).cast("long")


def dup_line_share(text: Column, words: Column) -> Column:
    """`n_dup_lines` as a share of the lines that hold a word."""
    return let(
        _non_blank_lines(text), lambda lines: try_divide(_n_copies(lines), size(lines))
    )


def n_repeat_words(text: Column, words: Column) -> Column:
    """Words inside any occurrence of a window of eight words that occurs more than once."""
    starts = sequence(lit(1), size(words) - _NGRAM_SIZE + 1)
    windows = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, _NGRAM_SIZE))
    )
    # Most texts repeat no window, which a hash set shows without sorting.
    covered = let(
        windows,
        lambda all_: when(
            _n_copies(all_) > 0, let(_repeated_ngram_starts(all_), _coverage)
        ),
    )
    return coalesce(when(size(words) > _NGRAM_SIZE, covered), lit(0)).cast("long")


def capitals_share(text: Column, words: Column) -> Column:
    """The share of words that have two capitals in a row."""
    shouted = F.filter(words, lambda word: word.rlike(r"\p{Lu}\p{Lu}"))
    return try_divide(size(shouted), size(words))


def stutter_share(text: Column, words: Column) -> Column:
    """The share of words that equal the word before."""
    echoes = F.filter(words, lambda word, place: word == get(words, place - 1))
    return try_divide(size(echoes), size(words))


@dataclass(frozen=True)
class Rule:
    """Rejects a document if `rejects(its measure, its number of words)` is true; null passes."""

    name: str
    measure: Measure
    rejects: Callable[[Column, Column], Column]


REPORTED_MEASURES = (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)

BASE_RULES = (
    Rule("too_short", n_words, lambda count, _: count < 20),
    Rule(
        "repeated_passages",
        n_repeat_words,
        lambda repeated, count: 100 * repeated > 30 * count,
    ),
)
EXTRA_RULES = (
    Rule("symbols", n_symbols, lambda symbols, count: 5 * symbols > count),
    Rule(
        "word_length",
        word_chars,
        lambda chars, count: ~chars.between(2 * count, 20 * count),
    ),
    Rule("repeated_lines", dup_line_share, lambda share, _: share > 0.5),
    Rule("shouting", capitals_share, lambda share, _: share > 0.5),
    Rule("stuttering", stutter_share, lambda share, _: share > 0.3),
)


@dataclass(frozen=True)
class Profile:
    """What a sample showed.

    `nanoseconds` is each rule's mean time for a document. `outcomes` counts the documents by the
    set of rules that reject them.
    """

    nanoseconds: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]


def assess_quality(
    docs: DataFrame,
    further_rules: Sequence[Rule] = EXTRA_RULES,
    sample_size: int = SAMPLE_SIZE,
    text_column: str = "text",
) -> DataFrame:
    """Add the `REPORTED_MEASURES`, `base_failed` (a base rule rejects) and `kept` (no rule does).

    A null or empty text has measures of 0 and is too short.
    """
    rules = [*BASE_RULES, *further_rules]
    text = sanitize_text(text_column)
    profile = profile_rules(docs, rules, sample_size, text_column, REPORTED_MEASURES)
    cascade = order_rules(rules, profile)

    def report(text: Column, words: Column, known: Mapping[Measure, Column]) -> Column:
        return struct(
            *(value.alias(measure.__name__) for measure, value in known.items()),
            _evaluate_cascade(BASE_RULES, text, words, known)
            .isNotNull()
            .alias("base_failed"),
            _evaluate_cascade(cascade, text, words, known).isNull().alias("kept"),
        )

    return with_struct_fields(docs, _with_measures(text, REPORTED_MEASURES, report))


def filter_by_quality_rules(
    docs: DataFrame,
    further_rules: Sequence[Rule] = EXTRA_RULES,
    sample_size: int = SAMPLE_SIZE,
    text_column: str = "text",
) -> DataFrame:
    """The rows that `assess` keeps, unchanged, measuring no more than the verdict needs."""
    rules = [*BASE_RULES, *further_rules]
    cascade = order_rules(rules, profile_rules(docs, rules, sample_size, text_column))
    return docs.filter(first_failed_rule(cascade, sanitize_text(text_column)).isNull())


def first_failed_rule(cascade: Sequence[Rule], text: Column) -> Column:
    """The name of the first rule that rejects a text, or null. Later rules are not evaluated."""
    return _with_measures(
        text, (), lambda *document: _evaluate_cascade(cascade, *document)
    )


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    sample_size: int = SAMPLE_SIZE,
    text_column: str = "text",
    paid_for: Sequence[Measure] = (),
) -> Profile:
    """Try every rule on about `sample_size` documents, reading the JVM's clock between rules.

    The measures in `paid_for` are needed whatever the verdict, so no rule is charged for them.
    """

    def trial(text: Column, words: Column, known: Mapping[Measure, Column]) -> Column:
        clock = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")
        verdicts = [_evaluate_cascade([rule], text, words, known) for rule in rules]
        steps = [*verdicts, lit(None).cast("string")]
        return array(
            *(struct(clock.alias("began"), step.alias("verdict")) for step in steps)
        )

    sample = docs.select(text_column).sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    trials = sample.select(
        _with_measures(sanitize_text(text_column), paid_for, trial).alias("steps")
    )
    spent = (
        F.sum(expr(f"steps[{n + 1}].began - steps[{n}].began"))
        for n in range(len(rules))
    )
    outcomes = (
        trials.groupBy(array_compact("steps.verdict").alias("rejected_by"))
        .agg(F.count("*").alias("documents"), array(*spent).alias("spent"))
        .collect()
    )
    tried = max(sum(row.documents for row in outcomes), 1)
    return Profile(
        {
            rule.name: sum(row.spent[n] for row in outcomes) / tried
            for n, rule in enumerate(rules)
        },
        {frozenset(row.rejected_by): row.documents for row in outcomes},
    )


def order_rules(rules: Sequence[Rule], profile: Profile) -> list[Rule]:
    """Again and again, take the rule that rejects most of the remaining sample per nanosecond.

    So a rule gets no credit for what an earlier one catches. Among equals the cheapest is first.
    """
    waiting, remaining, cascade = list(rules), dict(profile.outcomes), []

    def worth(rule: Rule) -> tuple[float, float]:
        cost = max(profile.nanoseconds[rule.name], 1.0)
        return (
            sum(n for rejecting, n in remaining.items() if rule.name in rejecting)
            / cost,
            -cost,
        )

    while waiting:
        best = max(waiting, key=worth)
        waiting.remove(best)
        cascade.append(best)
        remaining = {
            names: n for names, n in remaining.items() if best.name not in names
        }
    return cascade


def _with_measures(
    source: Column,
    measures: Sequence[Measure],
    body: Callable[[Column, Column, Mapping[Measure, Column]], Column],
) -> Column:
    """`body(text, words, values of the measures)`, with each of these evaluated once."""

    def measured(text: Column, words: Column) -> Column:
        values = array(*(measure(text, words) for measure in measures))
        return let(
            values,
            lambda v: body(text, words, {m: v[n] for n, m in enumerate(measures)}),
        )

    def split(text: Column) -> Column:
        return let(
            regexp_extract_all(text, lit(_WORD), 0), lambda words: measured(text, words)
        )

    return let(source, split)


def _evaluate_cascade(
    cascade: Sequence[Rule],
    text: Column,
    words: Column,
    known: Mapping[Measure, Column],
) -> Column:
    def verdict(rule: Rule) -> Column:
        value = (
            known[rule.measure] if rule.measure in known else rule.measure(text, words)
        )
        rejected = let(
            value, lambda measured: rule.rejects(measured, n_words(text, words))
        )
        return when(rejected, rule.name)

    return coalesce(*map(verdict, cascade))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))


def _n_copies(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _repeated_ngram_starts(windows: Column) -> Column:
    """The places of the windows that have an equal, ascending."""

    def with_equal_neighbour(ordered: Column) -> Column:
        def has_one(entry: Column, place: Column) -> Column:
            before = get(ordered, place - 1)
            after = get(ordered, place + 1)
            return (entry["words"] == before["words"]) | (
                entry["words"] == after["words"]
            )

        return F.filter(ordered, has_one)["start"]

    placed = transform(
        windows, lambda w, start: struct(w.alias("words"), start.alias("start"))
    )
    return sort_array(let(sort_array(placed), with_equal_neighbour))


def _coverage(starts: Column) -> Column:
    """How many words the windows at these ascending places cover together."""

    def added(start: Column, place: Column) -> Column:
        return least(lit(_NGRAM_SIZE), start - get(starts, place - 1))

    return array_total(transform(starts, added))
