"""Conform rows to a declared table schema and flag those that fail validation.

A *validated* DataFrame has the table's columns plus three check columns, all null for valid rows:
`problem`, `problem_column`, and `raw_record` (the original source row).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import sql_string_literal, quoted
from starloom.functions.parsing import INTEGER_TYPES, is_fractional_type, parse_as
from starloom.operators.frames import expand_struct_once
from starloom.schema import Field, TableSpec

Parser = Callable[[Column, str], Column]

CHECK_COLUMNS = ("problem", "problem_column", "raw_record")
# Metadata stored alongside a rejected row's values. Readers supply the file and line number.
REJECT_DETAILS = {
    **dict.fromkeys(CHECK_COLUMNS, "string"),
    "file_key": "string",
    "line_no": "bigint",
}


def convert(
    value: Column, source_type: str, target_type: str, parse: Parser = parse_as
) -> Column:
    """Cast a value to `target_type`, or null on failure. Fractions are rounded, not truncated."""
    if source_type == target_type:
        return value
    if source_type == "string":
        return parse(value, target_type)
    if is_fractional_type(source_type) and target_type in INTEGER_TYPES:
        value = F.round(value)
    return value.try_cast(target_type)


def _violation_conditions(
    field: Field, source_col: str, source_type: str
) -> Iterator[tuple[str, str]]:
    """Yield (SQL condition, problem) for each constraint of `field` that a value can violate."""
    target_col = quoted(field.name)
    if source_type != field.type:
        source_present = (
            f"{source_col} <> ''"
            if source_type == "string"
            else f"{source_col} IS NOT NULL"
        )
        yield f"{target_col} IS NULL AND {source_present}", "bad_value"
    if field.required:
        yield f"{target_col} IS NULL", "required"
    if field.max_length is not None:
        # Check the byte length first: it needs no string scan and short-circuits nearly all values.
        limit = field.max_length
        yield f"octet_length({target_col}) > {limit} AND length({target_col}) > {limit}", "too_long"


def conform(
    df: DataFrame,
    spec: TableSpec,
    *,
    keep: Sequence[str] = (),
    parse: Parser = parse_as,
    strict: bool = False,
) -> DataFrame:
    """Map the columns of `df` to `spec` by position, cast them and validate every row.

    The first column that fails validation sets `problem`: 'bad_value', 'required' or 'too_long'.
    Empty strings become null in non-string columns. Columns named in `keep` are passed through
    unmapped; check columns kept from an earlier step take precedence over violations found here.
    With `strict`, evaluating the result fails on the first invalid row.
    """
    aliases = [
        name if name in keep else f"_source{i}" for i, name in enumerate(df.columns)
    ]
    source_fields = {
        alias: source for alias, source in zip(aliases, df.schema) if alias not in keep
    }
    if len(source_fields) != len(spec.fields):
        raise ValueError(
            f"{spec.name} has {len(spec.fields)} columns, the source has {len(source_fields)}"
        )

    typed_cols, violations = [], []
    for field, (alias, source) in zip(spec.fields, source_fields.items()):
        source_type = source.dataType.simpleString()
        typed_cols.append(
            convert(F.col(alias), source_type, field.type, parse).alias(field.name)
        )
        violations += [
            (*violation, field.name)
            for violation in _violation_conditions(field, alias, source_type)
        ]
    typed_df = (
        df.toDF(*aliases)
        .select("*", *typed_cols)
        .selectExpr("*", _first_violation_sql(violations))
    )

    raw_fields_sql = ", ".join(
        f"{sql_string_literal(source.name)}, {alias}"
        for alias, source in source_fields.items()
    )
    check_exprs = {
        "problem": "_fault.problem",
        "problem_column": "_fault.name",
        "raw_record": f"to_json(named_struct({raw_fields_sql}))",
    }
    if "problem" in keep:
        upstream_problem_col = "problem_column" if "problem_column" in keep else "NULL"
        check_exprs["problem"] = "coalesce(problem, _fault.problem)"
        check_exprs["problem_column"] = (
            f"IF(problem IS NULL, _fault.name, {upstream_problem_col})"
        )
    if "raw_record" in keep:
        check_exprs["raw_record"] = "raw_record"
    check_exprs["raw_record"] = (
        f"IF({check_exprs['problem']} IS NULL, NULL, {check_exprs['raw_record']})"
    )
    validated_df = typed_df.selectExpr(
        *(quoted(name) for name in (*spec.columns, *keep) if name not in check_exprs),
        *(f"{expr} AS {name}" for name, expr in check_exprs.items()),
    )
    return fail_on_problem(validated_df) if strict else validated_df


def _first_violation_sql(violations: Sequence[tuple[str, str, str]]) -> str:
    """Build the SQL for `_fault`: (problem, name) of the first violation whose condition is true."""
    cases = " ".join(
        f"WHEN {condition} THEN named_struct('problem', '{problem}', 'name', {sql_string_literal(name)})"
        for condition, problem, name in violations or [("false", "", "")]
    )
    return f"CASE {cases} END AS _fault"


def _with_pushdown_barrier(validated_df: DataFrame) -> DataFrame:
    """Block predicate pushdown on `problem`, which would re-evaluate every type conversion."""
    other_cols = [quoted(name) for name in validated_df.columns if name != "problem"]
    barrier_df = validated_df.select(
        *other_cols, expand_struct_once(F.struct("problem"))
    )
    return barrier_df.select(*map(quoted, validated_df.columns))


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the three check columns."""
    return (
        _with_pushdown_barrier(validated_df)
        .filter("problem IS NULL")
        .drop(*CHECK_COLUMNS)
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return _with_pushdown_barrier(validated_df).filter("problem IS NOT NULL")


def fail_on_problem(validated_df: DataFrame) -> DataFrame:
    """Add a strict-mode assertion so that evaluating the DataFrame fails on the first invalid row."""
    detail_cols = [
        name
        for name in REJECT_DETAILS
        if name in validated_df.columns and name != "raw_record"
    ]
    message = F.concat(F.lit("rejected row: "), F.to_json(F.struct(*detail_cols)))
    return _with_pushdown_barrier(validated_df).filter(
        F.assert_true(F.isnull("problem"), message).isNull()
    )
