"""Tests for the quality rules: metrics against a Python reference, ordering and short-circuiting."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, raise_error

from pulsemill.llm import jobs
from pulsemill.llm import quality_rules as rules
from pulsemill.llm.quality_rules import Profile, Rule
from tests.comparing import assert_same_rows, index_by_key
from tests.llm.corpus import documents, random_strings, generate_prose, sample_texts
from tests.plan_checks import get_physical_plan

ALL_RULES = [*rules.BASE_RULES, *rules.EXTRA_RULES]


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_metrics_match_reference_and_filter_matches_assessment(spark, sample):
    texts = sample_texts(sample) + random_strings(400, ["a ", "a ", "b\n", "# "], 90)
    docs = documents(spark, texts)
    assessed_df = rules.assess_quality(docs)
    for doc_id, row in index_by_key(assessed_df, "doc_id").items():
        assert reference_metrics(texts[doc_id] or "").items() <= row.items()
        assert not (row["kept"] and row["base_failed"])
    assert_same_rows(
        rules.filter_by_quality_rules(docs),
        assessed_df.filter("kept").select(*docs.columns),
    )


# Each text is built to fail only the rule it is keyed by. The None entry passes every rule.
TEXTS_BY_FAILED_RULE = {
    None: generate_prose(1, 200),
    "too_short": generate_prose(2, 19),
    "repeated_passages": f"{generate_prose(3, 30)} {generate_prose(4, 100)} {generate_prose(3, 30)}",
    "symbols": generate_prose(5, 100).replace(" ", "## "),
    "word_length": " ".join(
        generate_prose(n, 9).replace(" ", "").replace("\n", "") for n in range(40)
    ),
    "repeated_lines": "".join(f"item{n} more{n}\nhome\nback\n" for n in range(30)),
    "shouting": generate_prose(6, 100).upper(),
    "stuttering": " ".join(f"{word} {word}" for word in generate_prose(7, 50).split()),
}


@pytest.mark.parametrize("cascade", [ALL_RULES, ALL_RULES[::-1]])
def test_each_rule_detects_its_violation_regardless_of_order(spark, cascade):
    docs = documents(spark, TEXTS_BY_FAILED_RULE.values()).orderBy("doc_id")
    rows = docs.select(rules.first_failed_rule(cascade, col("text"))).collect()
    assert [failed_rule for (failed_rule,) in rows] == list(TEXTS_BY_FAILED_RULE)


def test_evaluation_short_circuits_after_first_failed_rule(spark):
    raising_rule = Rule(
        "trap", lambda text, _: raise_error(text).cast("int"), lambda n, _: n > 0
    )
    failed_rule = rules.first_failed_rule(
        [rules.BASE_RULES[0], raising_rule], col("text")
    )
    assert documents(spark, ["short"]).select(failed_rule).first()[0] == "too_short"


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"slow": 100.0, "quick": 2.0, "echo": 3.0, "rare": 4.0, "idle": 1.0}
    outcomes = {("quick", "echo", "slow"): 30, ("slow",): 20, ("rare",): 2, (): 50}
    profile = Profile(costs, {frozenset(names): n for names, n in outcomes.items()})
    ordered_rules = rules.order_rules(
        [Rule(name, rules.n_words, None) for name in costs], profile
    )
    assert [rule.name for rule in ordered_rules] == [
        "quick",
        "rare",
        "slow",
        "idle",
        "echo",
    ]


def test_profiling_measures_cost_and_selectivity(spark):
    docs = documents(
        spark, [generate_prose(n, 2_000 if n % 4 else 5) for n in range(200)]
    )
    profile = rules.profile_rules(docs, rules.BASE_RULES)
    assert profile.outcomes == {frozenset(): 150, frozenset(["too_short"]): 50}
    assert (
        profile.nanoseconds["repeated_passages"] > profile.nanoseconds["too_short"] > 0
    )


def test_handles_empty_input_duplicate_rows_and_column_collisions(spark):
    assert rules.assess_quality(documents(spark, [])).collect() == []
    assert rules.filter_by_quality_rules(documents(spark, [])).collect() == []
    docs = documents(spark, [generate_prose(1, 50)] * 2, ids=[None, None])
    docs = docs.withColumns({name: lit("x") for name in ("n_words", "kept", "steps")})
    rows = rules.assess_quality(docs).collect()
    assert [(row.n_words, row.kept, row.steps) for row in rows] == [(50, True, "x")] * 2


def test_job_has_no_shuffle_or_python_udfs(spark, sample):
    plan = get_physical_plan(jobs.quality_report(spark, sample))
    assert not re.search("Exchange|Python|Arrow", plan)
