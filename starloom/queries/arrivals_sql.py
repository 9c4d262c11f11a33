"""DuckDB reference SQL for the `arrivals` queries."""

from starloom.queries.common_sql import DATE_PATTERN, number, whole, with_ctes

_VISA_VALUES = (
    "(VALUES ('1', 'Business'), ('2', 'Pleasure'), ('3', 'Student')) visas(code, label)"
)

_LABEL_CTES = rf"""
    tails AS (
        SELECT file_key, format, substr(content, instr(content, format)) AS tail
        FROM (SELECT file_key, replace(body, chr(9), '') AS content,
                     unnest(['i94cntyl', 'i94prtl', 'i94model', 'i94addrl']) AS format
              FROM label_files)
        WHERE contains(content, format)),
    block_lines AS (
        SELECT file_key, format, unnest(range(len(lines))) AS place,
               string_split(replace(unnest(lines), '''', ''), '=') AS sides
        FROM (SELECT *, string_split(split_part(tail, ';', 1), chr(10)) AS lines
              FROM tails WHERE contains(tail, ';'))),
    all_labels AS (
        SELECT file_key, format, regexp_replace(sides[1], '^\s+|\s+$', '', 'g') AS code,
               arg_max(regexp_replace(sides[2], '^\s+|\s+$', '', 'g'), place) AS label
        FROM block_lines WHERE place > 0 AND len(sides) = 2 GROUP BY ALL
        UNION ALL SELECT file_key, 'i94visa', code, label FROM label_files, {_VISA_VALUES}),
    latest AS (FROM all_labels WHERE file_key = (SELECT max(file_key) FROM label_files))"""


def _code(value: str) -> str:
    return f"""
        CASE WHEN isfinite({value}) AND {value} = floor({value}) THEN {value}::HUGEINT::VARCHAR
             WHEN NOT isnan({value}) THEN 'fractional' END"""


# Maps each coded column to (code expression, format name, label column name).
_CODED_COLUMNS = {
    "i94cit": (_code("i94cit"), "i94cntyl", "citizenship"),
    "i94res": (_code("i94res"), "i94cntyl", "residence"),
    "i94port": ("i94port", "i94prtl", "port"),
    "i94mode": (_code("i94mode"), "i94model", "travel_mode"),
    "i94addr": ("i94addr", "i94addrl", "stay_state"),
    "i94visa": (_code("i94visa"), "i94visa", "visa"),
}


def _label_lookup_sql(column: str) -> str:
    code, format_name, label = _CODED_COLUMNS[column]
    return f"(SELECT label FROM latest WHERE format = '{format_name}' AND code = {code}) AS {label}"


LABEL_TABLE = with_ctes(_LABEL_CTES) + "FROM all_labels"

LITERAL_LOOKUP = f"""
    SELECT cicid, i94visa, label AS visa
    FROM arrivals LEFT JOIN {_VISA_VALUES} ON code = {_code("i94visa")}"""

LOOKUP_DECODE = (
    with_ctes(_LABEL_CTES)
    + f"SELECT cicid, {', '.join(map(_label_lookup_sql, _CODED_COLUMNS))} FROM arrivals"
)

_CODE_OCCURRENCES = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, '{format_name}' AS format, {code} AS code FROM arrivals"
    for column, (code, format_name, _) in _CODED_COLUMNS.items()
)

UNKNOWN_CODES = f"""{with_ctes(_LABEL_CTES)}
    SELECT column_name, code, count(*) AS row_count
    FROM ({_CODE_OCCURRENCES}) ANTI JOIN latest USING (format, code)
    WHERE code IS NOT NULL GROUP BY ALL"""

_NUMERIC_COLUMNS = (
    "i94yr i94mon i94cit i94res arrdate i94mode depdate i94bir i94visa admnum".split()
)
_NAN_TO_NULL_COLUMNS = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in _NUMERIC_COLUMNS
)

ARRIVALS_MONTHLY = f"""{with_ctes(_LABEL_CTES)}
    SELECT i94yr::INT AS year, i94mon::INT AS month, residence, visa, count(*) AS arrival_count,
           avg(stay) FILTER (isfinite(stay) AND stay >= 0) AS mean_stay_days
    FROM (SELECT *, depdate - arrdate AS stay, {_label_lookup_sql("i94res")}, {_label_lookup_sql("i94visa")}
          FROM (SELECT DISTINCT * REPLACE ({_NAN_TO_NULL_COLUMNS}) FROM arrivals))
    WHERE i94yr IN (FROM range(1, 10000)) AND i94mon IN (FROM range(1, 13))
    GROUP BY ALL"""

ARRIVALS_STATE_DEMOGRAPHICS = f"""
    SELECT *, if(population > 0, 1000 * arrival_count / population, NULL) AS arrivals_per_1000
    FROM (SELECT state_code, count(city) AS cities,
                 (sum(people) FILTER (city IS NOT NULL))::BIGINT AS population,
                 (SELECT count(*) FROM arrivals WHERE i94addr = state_code) AS arrival_count
          FROM (SELECT state_code, city, max({whole("total_population")}) AS people
                FROM city_demographics WHERE state_code IS NOT NULL GROUP BY ALL)
          GROUP BY state_code)"""

ARRIVALS_PORT_CLIMATE = f"""{with_ctes(_LABEL_CTES)},
    ports AS (
        SELECT i94port, i94mon::INT AS month, trim(string_split(port, ',')[1], ' ') AS city,
               count(*) AS arrival_count
        FROM (SELECT *, {_label_lookup_sql("i94port")} FROM arrivals)
        WHERE i94port IS NOT NULL AND i94mon IN (FROM range(1, 13)) GROUP BY ALL),
    measured AS (
        SELECT lower(trim(city, ' ')) AS place, month(try_cast(dt AS DATE)) AS measured_in,
               {number("average_temperature")} AS celsius
        FROM city_temperatures WHERE country = 'Orvessia' AND regexp_full_match(dt, '{DATE_PATTERN}'))
    SELECT ports.*, count(celsius) AS readings, avg(celsius) AS mean_temperature
    FROM ports LEFT JOIN measured ON place = lower(city) AND measured_in = month
    GROUP BY ALL"""
