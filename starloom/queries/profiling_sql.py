"""DuckDB reference SQL for the exact (non-approximate) queries in `profiling`."""

from starloom.queries.profiling import PROFILED_DATASETS, WIDEST_DATASETS


def _cells(table: str) -> str:
    """Build SQL that unpivots `table` to (record, column_name, column_type, place, value).

    Missing values, including NaN, are returned as null.
    """
    return f"""(
        SELECT record, column_name, type AS column_type, cid AS place,
               CASE WHEN type <> 'DOUBLE' THEN v
                    WHEN NOT isnan(v::DOUBLE) THEN (v::DOUBLE + 0)::VARCHAR END AS value
        FROM (SELECT row_number() OVER () AS record, COLUMNS(*)::VARCHAR FROM {table})
             UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (record))))
             JOIN pragma_table_info('{table}') ON name = column_name)"""


def _union_per_table(tables: tuple[str, ...], select_template: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, {select_template.format(table=table, cells=_cells(table))}"
        for table in tables
    )


ROW_COUNT = _union_per_table(PROFILED_DATASETS, "count(*) AS row_count FROM {table}")

DATASET_CHECKS = _union_per_table(
    PROFILED_DATASETS,
    """*, distinct_rows = row_count AS no_duplicates, complete_rows = row_count AS no_nulls
       FROM (SELECT (SELECT count(*) FROM {table}) AS row_count,
                    (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
                    count(DISTINCT record) - count(DISTINCT record) FILTER (value IS NULL)
                        AS complete_rows
             FROM {cells})""",
)

CHECK_NO_DUPLICATES = (
    f"SELECT * EXCLUDE (complete_rows, no_nulls) FROM ({DATASET_CHECKS})"
)

CHECK_NO_NULLS = (
    f"SELECT * EXCLUDE (distinct_rows, no_duplicates) FROM ({DATASET_CHECKS})"
)

NULL_PROFILE = _union_per_table(
    PROFILED_DATASETS,
    """name AS column_name, count(record) AS row_count, row_count - count(value) AS missing_count,
       missing_count / nullif(row_count, 0) AS missing_share
       FROM pragma_table_info('{table}') LEFT JOIN {cells} ON name = column_name GROUP BY name""",
)

DISTINCT_COUNT_ALL = _union_per_table(
    WIDEST_DATASETS,
    """name AS column_name, count(DISTINCT value) AS distinct_count
       FROM pragma_table_info('{table}') LEFT JOIN {cells} ON name = column_name GROUP BY name""",
)

VALUE_FREQUENCIES = f"""
    SELECT column_name,
           (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value))::INT
               AS place,
           value, row_count, count(*) OVER (PARTITION BY column_name) AS distinct_count
    FROM (SELECT column_name, value, count(*) AS row_count FROM {_cells("arrivals")}
          WHERE column_type = 'VARCHAR' AND value IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10"""

MISSING_PATTERNS = f"""
    SELECT pattern, missing_columns, count(*) AS row_count
    FROM (SELECT coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (value IS NULL), '')
                     AS pattern,
                 (count(*) - count(value))::INT AS missing_columns
          FROM {_cells("arrivals")} GROUP BY record)
    GROUP BY ALL"""

DROP_DUPLICATES = "SELECT DISTINCT * FROM arrivals"

DROP_NULL_ROWS = """
    FROM arrivals
    WHERE COLUMNS(*) IS NOT NULL
      AND NOT isnan(COLUMNS(* EXCLUDE (i94port, i94addr, gender, airline, fltno, visatype)))"""
