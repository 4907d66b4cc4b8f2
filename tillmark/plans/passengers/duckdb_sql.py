"""Reference DuckDB SQL for the passenger jobs, used by the tests to compute expected results."""

from tillmark.operators.duckdb_sql import is_valid_number_sql


def _cleaned_passengers_sql(passengers: str) -> str:
    return f"""
WITH aged AS (
    SELECT *, if(isfinite(age), age, NULL) AS known,
           if(sex IS NULL OR pclass IS NULL, NULL, median(known) OVER (PARTITION BY sex, pclass)) AS typical
    FROM {passengers})
SELECT passenger_id, survived, pclass, full_name, sex, coalesce(known, typical) AS age, sib_sp, parch, embarked,
       known IS NULL AND typical IS NOT NULL AS age_filled
FROM aged WHERE embarked != ''"""


def _passenger_groups_sql(passengers: str) -> str:
    return f"""(
    SELECT *, try_cast(trunc(age / 10) * 10 AS INT) AS age_group,
           coalesce(sib_sp = 1 AND parch = 1, false)::INT AS has_fam,
           trim(split_part(string_split(full_name, ',')[2], '.', 1), e' \\t\\n\\f\\r' || chr(11)) AS title,
           if(title IN ('Mr', 'Miss', 'Mrs', 'Master'), title, 'Other') AS title_group
    FROM ({_cleaned_passengers_sql(passengers)}))"""


_SURVIVAL = """count(*) FILTER (survived = 1) AS survivors, count(*) FILTER (survived = 0) AS deceased,
    count(*) AS passenger_count, 100 * passenger_count / sum(passenger_count) OVER () AS pct_of_total,
    100 * survivors / nullif(sum(survivors) OVER (), 0) AS pct_of_survivors,
    100 * deceased / nullif(sum(deceased) OVER (), 0) AS pct_of_deceased,
    100 * survivors / passenger_count AS survival_rate"""

PASSENGER_CLEAN = _cleaned_passengers_sql("passengers")

PASSENGER_GROUPS = f"SELECT passenger_id, age_group, has_fam, title, title_group FROM {_passenger_groups_sql('passengers')}"

COMMON_TITLES = f"""
SELECT title, count(*) AS passenger_count, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM {_passenger_groups_sql("passengers")} GROUP BY title QUALIFY title IS NOT NULL AND pct > 4"""

HIGH_SURVIVAL_GROUPS = f"""
SELECT sex, age_group, pclass, {_SURVIVAL}
FROM {_passenger_groups_sql("passengers")}
WHERE sex IS NOT NULL AND age_group IS NOT NULL AND pclass IS NOT NULL AND survived IN (0, 1)
GROUP BY sex, age_group, pclass QUALIFY passenger_count > 5 AND survival_rate > 80"""

_FIELD = '("(?:[^"]|"")*"|[^,"]*),'
_HEADERS = {
    "survived": "Survived",
    "pclass": "Pclass",
    "full_name": "Name",
    "sex": "Sex",
    "age": "Age",
    "sib_sp": "SibSp",
    "parch": "Parch",
    "cabin": "Cabin",
    "embarked": "Embarked",
}
_NUMBERS = {
    "passenger_id": "BIGINT",
    "survived": "INT",
    "pclass": "INT",
    "age": "DOUBLE",
    "sib_sp": "INT",
    "parch": "INT",
}
_TEXTS = ", ".join(
    f"nullif(l.fields[list_position(h.fields[2:], '{header}') + 1], '') AS {c}"
    for c, header in _HEADERS.items()
)
_VALID = " AND ".join(
    is_valid_number_sql(name, dtype) for name, dtype in _NUMBERS.items()
)
_VALUES = ", ".join(
    f"if(good, {c}, NULL)::{_NUMBERS.get(c, 'VARCHAR')} AS {c}"
    for c in ("passenger_id", *_HEADERS)
)

PASSENGER_CSV_LOAD = f"""
WITH split AS (
    SELECT *, if(regexp_full_match(line_text || ',', '(?:{_FIELD})+'),
                 [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                  FOR f IN regexp_extract_all(line_text || ',', '{_FIELD}', 1)],
                 NULL) AS fields
    FROM passenger_csv WHERE line_text != ''),
texts AS (
    SELECT l.file_name, l.line_no, len(l.fields) = len(h.fields) AS complete, nullif(l.fields[1], '') AS passenger_id,
           {_TEXTS}
    FROM split l LEFT JOIN split h ON h.file_name = l.file_name AND h.line_no = 1 WHERE l.line_no > 1)
SELECT file_name, line_no, if(good, 'ok', 'bad') AS status, {_VALUES}
FROM (SELECT *, complete AND passenger_id IS NOT NULL AND {_VALID} AS good FROM texts)"""

_GROUPINGS = "sex pclass age_group sex|pclass sex|age_group sex|age_group|pclass sex|has_fam sex|title_group".split()
_TABLES = " UNION ALL ".join(
    f"""SELECT '{name}' AS grouped_by, ({values_expr})::VARCHAR AS group_values, {_SURVIVAL}
        FROM grouped WHERE survived IN (0, 1) AND group_values IS NOT NULL GROUP BY 1, 2"""
    for name, values_expr in [
        ("all", "'all'"),
        *((name, name.replace("|", " || '|' || ")) for name in _GROUPINGS),
    ]
)

PASSENGER_SURVIVAL_REPORT = f"""
WITH loaded AS (SELECT * FROM ({PASSENGER_CSV_LOAD}) WHERE status = 'ok'), grouped AS {_passenger_groups_sql("loaded")}
{_TABLES}"""
