"""Declarative data-quality rules, evaluated with as few scans as possible.

A row rule is a boolean "violates" expression; all row rules of a table become
``count_if`` columns of one aggregate, so a table is scanned once for all of
them. Uniqueness needs a grouping per key set. Reconciliation and foreign-key
rules compare two tables. Results become report rows (one per rule), and the
gate raises after the report is written when a blocking rule failed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRITICAL, ERROR, WARNING = "CRITICAL", "ERROR", "WARNING"


# Violation expressions (a NULL result counts as passing).


def not_null_violation(c: str) -> Column:
    return F.col(c).isNull()


def length_violation(c: str, n: int) -> Column:
    return F.length(c) != n


def allowed_violation(c: str, values: Sequence[str]) -> Column:
    return ~F.col(c).isin(list(values))


def range_violation(c: str, minimum=None, maximum=None) -> Column:
    """Outside inclusive bounds; either bound is optional and with neither nothing fails.

    NaN is greater than every number in Spark, so it passes a lower bound and
    fails an upper one.
    """
    col = F.col(c)
    if minimum is not None and maximum is not None:
        return ~col.between(minimum, maximum)
    if minimum is not None:
        return col < minimum
    if maximum is not None:
        return col > maximum
    return F.lit(False)


def greater_than_violation(c: str, value) -> Column:
    return F.col(c) <= value


def required_when_violation(status: str, required: str, values: Sequence[str]) -> Column:
    return F.col(status).isin(list(values)) & F.col(required).isNull()


def timestamp_order_violation(earlier: str | Column, later: str | Column, status: str | None = None, values=None) -> Column:
    a = F.col(earlier) if isinstance(earlier, str) else earlier
    b = F.col(later) if isinstance(later, str) else later
    v = a > b
    if status is not None:
        v = v & F.col(status).isin(list(values))
    return v


def count_violations(df: DataFrame, violations: dict[str, Column]) -> DataFrame:
    """One row: the violation count of every named expression, from a single scan."""
    return df.agg(*[F.count_if(v).alias(n) for n, v in violations.items()])


def duplicated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: how many keys occur more than once (keys, not surplus rows; NULL is a key)."""
    return df.groupBy(*keys).count().agg(F.count_if(F.col("count") > 1).alias("violations"))


def orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Child rows whose key has no parent; a NULL foreign key is an orphan."""
    pk = pk or fk
    p = parent.select(F.col(pk).alias("__pk"), *[F.col(c).alias(f"__{c}") for c in by]).where(F.col("__pk").isNotNull())
    # Spark knows the size of a table's files, not of its copies for every state, and would broadcast all of them.
    p = p.hint("merge") if by else p
    same = F.col(fk) == F.col("__pk")
    for c in by:
        same = same & (F.col(c) == F.col(f"__{c}"))
    return child.join(p, same, "left_anti")


def count_orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """How many child rows have no parent, as ``violations``, for each state told apart by ``by``.

    Rows are counted per key before they move, so a key with very many rows is looked up once.
    """
    keys = child.groupBy(*by, fk).agg(F.count(F.lit(1)).alias("__rows"))
    return orphans(keys, parent, fk, pk, by).groupBy(*by).agg(F.coalesce(F.sum("__rows"), F.lit(0)).alias("violations"))


# Rules.


@dataclass(frozen=True)
class Rule:
    """One named rule over a table; ``kind`` says how its violations are counted."""

    table: str
    name: str
    severity: str
    kind: str
    violation: Column | None = None
    keys: tuple[str, ...] = ()
    expected: str = "0"


def not_null(table: str, column: str, severity: str = CRITICAL) -> Rule:
    return Rule(table, f"{table}.{column}.not_null", severity, "row", not_null_violation(column))


def exact_length(table: str, column: str, n: int, severity: str = ERROR) -> Rule:
    return Rule(table, f"{table}.{column}.length_{n}", severity, "row", length_violation(column, n))


def allowed(table: str, column: str, values: Sequence[str], severity: str = ERROR) -> Rule:
    return Rule(table, f"{table}.{column}.allowed_values", severity, "row", allowed_violation(column, values))


def in_range(table: str, column: str, minimum=None, maximum=None, severity: str = ERROR) -> Rule:
    label = f"{'' if minimum is None else minimum}..{'' if maximum is None else maximum}"
    return Rule(table, f"{table}.{column}.range_{label}", severity, "row", range_violation(column, minimum, maximum))


def greater_than(table: str, column: str, value, severity: str = ERROR) -> Rule:
    return Rule(table, f"{table}.{column}.greater_than_{value}", severity, "row", greater_than_violation(column, value))


def required_when(table: str, status: str, column: str, values: Sequence[str], severity: str = WARNING) -> Rule:
    name = f"{table}.{column}.required_when_{status}_in_{'_'.join(values)}"
    return Rule(table, name, severity, "row", required_when_violation(status, column, values))


def ordered(table: str, earlier, later, label: str, status: str | None = None, values=None, severity: str = WARNING) -> Rule:
    return Rule(table, f"{table}.{label}", severity, "row", timestamp_order_violation(earlier, later, status, values))


def unique(table: str, keys: Sequence[str], severity: str = CRITICAL) -> Rule:
    return Rule(table, f"{table}.unique_{'_'.join(keys)}", severity, "unique", keys=tuple(keys))


def not_empty(table: str, severity: str = CRITICAL) -> Rule:
    return Rule(table, f"{table}.not_empty", severity, "not_empty", expected="> 0")


# Evaluation.

def _named_values(one_row: DataFrame, names: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Turn a one-row aggregate with columns c0..cn into (validation_name, actual) rows."""
    pairs = [
        F.struct(F.lit(n).alias("validation_name"), F.col(f"c{i}").cast("string").alias("actual"))
        for i, n in enumerate(names)
    ]
    return one_row.select(*by, F.explode(F.array(*pairs)).alias("r")).select(*by, "r.*")


def evaluate_table(df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """Results of every rule over one table, as (validation_name, actual) rows.

    With ``by``, the table holds several states told apart by those columns, and each
    gets results of its own; a state without rows gets none.

    With one uniqueness rule, everything comes from a single grouping on that key:
    per key, the row count and each row rule's violations; then one tiny global
    aggregate. A current-state table is already partitioned by its key, so the
    grouping adds no shuffle. Other key sets get a grouping of their own.
    """
    row_rules = [r for r in rules if r.kind == "row"]
    empties = [r for r in rules if r.kind == "not_empty"]
    uniques = [r for r in rules if r.kind == "unique"]
    names = [r.name for r in (*row_rules, *empties)]
    parts: list[DataFrame] = []
    if uniques:
        first, rest = uniques[0], uniques[1:]
        per_key = df.groupBy(*by, *first.keys).agg(
            F.count(F.lit(1)).alias("__n"), *[F.count_if(r.violation).alias(f"v{i}") for i, r in enumerate(row_rules)]
        )
        one = per_key.groupBy(*by).agg(
            *[F.sum(f"v{i}").alias(f"c{i}") for i in range(len(row_rules))],
            *[F.coalesce(F.sum("__n"), F.lit(0)).alias(f"c{len(row_rules) + j}") for j in range(len(empties))],
            F.count_if(F.col("__n") > 1).alias(f"c{len(names)}"),
        )
        parts.append(_named_values(one.na.fill(0), [*names, first.name], by))
    else:
        rest = []
        aggs = [F.count_if(r.violation) for r in row_rules] + [F.count(F.lit(1)) for _ in empties]
        if aggs:
            one = df.groupBy(*by).agg(*[a.alias(f"c{i}") for i, a in enumerate(aggs)])
            parts.append(_named_values(one, names, by))
    for r in rest:
        dup = df.groupBy(*by, *r.keys).count().groupBy(*by).agg(F.count_if(F.col("count") > 1).alias("c0"))
        parts.append(_named_values(dup, [r.name], by))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_verdicts(spark: SparkSession, actuals: DataFrame, rules: Sequence[Rule], states: DataFrame | None = None) -> DataFrame:
    """Attach severity and expectation to each actual value and decide PASS or FAIL.

    ``states`` lists the states that were told apart, one row each: every rule then has a
    result in every state, with no violations where a table had no rows.

    The rule list is metadata (one row per declared rule), so it joins as a
    broadcast of known size.
    """
    meta = spark.createDataFrame(
        [(r.name, r.severity, r.expected, r.kind) for r in rules],
        "validation_name string, severity string, expected string, kind string",
    )
    by = states.columns if states is not None else []
    if states is None:
        j = actuals.join(F.broadcast(meta), "validation_name")
    else:
        j = states.join(F.broadcast(meta)).join(actuals, [*by, "validation_name"], "left").na.fill("0", ["actual"])
    passed = F.when(F.col("kind") == "not_empty", F.col("actual").cast("long") > 0).when(
        F.col("kind") == "reconcile", F.col("actual") == "0"
    ).otherwise(F.col("actual").cast("long") == 0)
    return j.select(
        *by,
        "validation_name",
        "severity",
        "expected",
        "actual",
        F.when(passed, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        F.col("kind").alias("remarks"),
    )


def report_rows(
    results: DataFrame, pipeline: str, job: str, execution_time: _dt.datetime, by: Sequence[str] = ()
) -> DataFrame:
    """The report layout: nine string columns, one row per rule."""
    return results.select(
        *by,
        F.lit(pipeline).alias("pipeline"),
        F.lit(job).alias("job"),
        F.lit(execution_time.strftime("%Y-%m-%d %H:%M:%S")).alias("execution_time"),
        "validation_name",
        "status",
        "severity",
        "expected",
        "actual",
        "remarks",
    )


def write_report(report: DataFrame, folder: str, run_date: _dt.date) -> str | None:
    """Write the report as one dated CSV file with a header; nothing when there are no rows.

    A report holds one row per declared rule, so gathering it into a single file
    is bounded by the rule count, not by the data.
    """
    path = f"{folder.rstrip('/')}/report_date={run_date.isoformat()}"
    # One row per rule: gathered once, so that the rules aren't evaluated for the check and again for the file.
    rows = report.collect()
    if not rows:
        return None
    report.sparkSession.createDataFrame(rows, report.schema).coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path


class QualityGateError(RuntimeError):
    """A blocking rule failed; raised after the report was written."""


def quality_gate(report: DataFrame, blocking: Sequence[str]) -> None:
    """Raise when a rule of a blocking severity failed. WARNING never blocks."""
    failed = report.where((F.col("status") == "FAIL") & F.col("severity").isin(list(blocking)))
    names = [r["validation_name"] for r in failed.select("validation_name").collect()]
    if names:
        raise QualityGateError(f"{len(names)} blocking rule(s) failed: {', '.join(sorted(names))}")


SILVER_BLOCKING = (CRITICAL,)
GOLD_BLOCKING = (CRITICAL, ERROR)
