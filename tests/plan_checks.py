"""Helpers for detecting physical plan patterns that do not scale to large or skewed logs."""

import re

from pyspark.sql import DataFrame

_LOG_SCAN = re.compile(r"FileScan parquet \[[^\]]*\btime#")
_GLOBAL_WINDOW = re.compile(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_scalability_issues(plan: str) -> list[str]:
    """Return the scalability issues found in a physical plan, if any."""
    forbidden_operators = (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    )
    issues = [operator for operator in forbidden_operators if operator in plan]
    if _GLOBAL_WINDOW.search(plan):
        issues.append("a window without partitions")
    lines = plan.splitlines()
    for index, line in enumerate(lines):
        if _LOG_SCAN.search(line) and _is_shuffled_without_reduction(
            lines[: index + 1]
        ):
            issues.append("raw log rows are shuffled")
    return issues


def _is_shuffled_without_reduction(lines_through_scan: list[str]) -> bool:
    depth = len(lines_through_scan[-1])
    for line in reversed(lines_through_scan):
        operator = line.lstrip(" :+-")
        if len(line) - len(operator) < depth:
            depth = len(line) - len(operator)
            if re.match(r"\w*Aggregate|Exchange", operator):
                return operator.startswith("Exchange")
    return False
