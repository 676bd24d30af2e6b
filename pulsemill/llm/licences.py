"""Detect licence notices by sentence matching (German, Manabe and Inoue, 2010).

Text is split into sentences, each sentence is normalised and mapped to the ids of known licence
sentences, and ordered rules are matched against the resulting id sequence. Everything runs as
per-row Spark expressions, without a shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from pulsemill.llm.columns import let, sanitize_text
from pulsemill.llm.licence_catalogue import (
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    TERMS,
    LicenceRule,
)
from pulsemill.llm.tables import with_struct_fields

# Terminal punctuation before whitespace (except in "v. 2"), or a line with no letters or digits.
_SENTENCE_END = r"(?<!\bv)[.!?](?=\s|$)|\n[^\n\p{L}\p{N}]*\n"
_UNKNOWN_SENTENCE_ID = "-"


def scan_licences(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add `licences` (sorted names), `terms` (the most restrictive category) and `sentence_ids`.

    Text that is null, empty or has no notice gets no licences and the terms 'unstated'. A licence
    is not reported if it is only mentioned, or if its sentences are out of order or interrupted. A
    grant under a licence missing from the catalogue is reported as 'Unknown' for manual review.
    Texts and sentences that contain none of the `keywords` skip pattern matching.
    """

    def detect_licences(sentence_ids: Column) -> Column:
        def summarise_matches(matched_rules: Column) -> Column:
            strictest_terms = get(
                lit(list(TERMS)), array_max(matched_rules["strictness"])
            )
            return struct(
                sort_array(array_distinct(matched_rules["licence"])).alias("licences"),
                coalesce(strictest_terms, lit("unstated")).alias("terms"),
                array_remove(sentence_ids, _UNKNOWN_SENTENCE_ID).alias("sentence_ids"),
            )

        return let(_match_rules(sentence_ids, rules), summarise_matches)

    def has_keyword(text: Column) -> Column:
        return reduce(or_, map(text.contains, keywords))

    def match_sentence(sentence: Column) -> Column:
        matched_ids = let(
            _normalise_sentence(sentence),
            lambda normalised: _identify_sentence(normalised, sentence_patterns),
        )
        return coalesce(
            when(has_keyword(sentence), matched_ids), lit([_UNKNOWN_SENTENCE_ID])
        )

    def extract_sentence_ids(text: Column) -> Column:
        # Drop fragments with no words, which are clause numbers or bullets.
        sentences = F.filter(
            split(text, _SENTENCE_END), lambda fragment: fragment.rlike(r"\p{L}{2}")
        )
        return when(
            has_keyword(text), flatten(transform(sentences, match_sentence))
        ).otherwise(array())

    return with_struct_fields(
        docs,
        let(
            let(lower(sanitize_text(text_column)), extract_sentence_ids),
            detect_licences,
        ),
    )


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = trim(regexp_replace(sentence, "[^a-z0-9]+", " "))
    return replace(cleaned, lit("licenc"), lit("licens"))


def _identify_sentence(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the ids of the patterns that match a normalised sentence, or null if none do."""
    match_exprs = (
        when(sentence.rlike(rf"\b{pattern}\b"), name)
        for name, pattern in sentence_patterns.items()
    )
    return let(array_compact(array(*match_exprs)), lambda ids: when(size(ids) > 0, ids))


def _match_rules(sentence_ids: Column, rules: Sequence[LicenceRule]) -> Column:
    """Apply the rules in order and return those that match. Each rule consumes its matched ids."""

    def build_state(unused: Column, matched: Column) -> Column:
        return struct(unused.alias("unused"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = replace(
            acc["unused"], rule["sequence"], lit(f" {_UNKNOWN_SENTENCE_ID} ")
        )
        next_state = build_state(remaining, array_append(acc["matched"], rule))
        return when(acc["unused"].contains(rule["sequence"]), next_state).otherwise(acc)

    rule_array = array(
        *(
            struct(
                lit(sequence).alias("sequence"),
                lit(rule.licence).alias("licence"),
                lit(TERMS.index(rule.terms)).alias("strictness"),
            )
            for rule in rules
            for sequence in _expand_rule_sequences(rule)
        )
    )
    joined_ids = concat(lit(" "), array_join(sentence_ids, "  "), lit(" "))
    return aggregate(
        rule_array, build_state(joined_ids, F.slice(rule_array, 1, 0)), apply_rule
    )["matched"]


def _expand_rule_sequences(rule: LicenceRule) -> list[str]:
    """Expand a rule's optional ids into all sequences of space-padded ids, longest first."""
    sequences = [""]
    for sentence_id in rule.sentences.split():
        extended = [f"{sequence} {sentence_id.rstrip('?')} " for sequence in sequences]
        sequences = extended + sequences if sentence_id.endswith("?") else extended
    return sorted(sequences, key=len, reverse=True)
