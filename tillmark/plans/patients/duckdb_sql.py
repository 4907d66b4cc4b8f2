"""Reference DuckDB SQL for the patient jobs, used by the tests to compute expected results from the input tables.

Neighbours and silhouette scores are computed by brute force, so those queries are only suitable for small tables.
"""

from tillmark.operators.duckdb_sql import (
    binned_counts_sql,
    correlation_matrix_sql,
    describe_sql,
    unpivot_sql,
    transposed_sample_sql,
    is_valid_number_sql,
)

_FEATURES = ["pregnancies", "glucose", "bp", "skin", "insulin", "bmi", "ped", "age"]
_COLUMNS = [*_FEATURES, "diagnosis"]


def _render_per_feature(template: str, separator: str = ", ") -> str:
    """Render the template once per feature, replacing `@` with the feature name, and join the results."""
    return separator.join(template.replace("@", name) for name in _FEATURES)


def _nullify_non_finite_sql(table: str) -> str:
    return f"SELECT * REPLACE (if(isfinite(bmi), bmi, NULL) AS bmi, if(isfinite(ped), ped, NULL) AS ped) FROM {table}"


def _nullify_unmeasured_sql(table: str = "patients") -> str:
    nullif_exprs = ", ".join(
        f"nullif({name}, 0) AS {name}"
        for name in ("glucose", "bp", "skin", "insulin", "bmi")
    )
    return f"SELECT * REPLACE ({nullif_exprs}) FROM ({_nullify_non_finite_sql(table)})"


def _filled(table: str) -> str:
    return f"""
SELECT p.* REPLACE ({_render_per_feature("coalesce(p.@, m.@, 0)::DOUBLE AS @")})
FROM ({_nullify_unmeasured_sql(table)}) p, (SELECT {_render_per_feature("median(@::DOUBLE) AS @")} FROM ({_nullify_unmeasured_sql()})) m"""


def _standardize_sql(rows: str, fit_rows: str) -> str:
    return f"""
SELECT p.* REPLACE ({_render_per_feature("(p.@ - mean_@) / coalesce(nullif(deviation_@, 0), 1) AS @")})
FROM ({rows}) p, (SELECT {_render_per_feature("avg(@) AS mean_@, stddev_pop(@) AS deviation_@")} FROM ({fit_rows}))"""


def _missing_profile_sql(table: str, rows: str) -> str:
    return f"""
SELECT '{table}' AS table_name, column_name, n - filled AS missing_rows, 100 * missing_rows / n AS pct_missing
FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM ({rows}))
      ON COLUMNS(* EXCLUDE (n)) INTO NAME column_name VALUE filled)
WHERE filled < n"""


_KNOWN_PASSENGERS = """
SELECT * REPLACE (if(isfinite(age), age, NULL) AS age, nullif(full_name, '') AS full_name, nullif(sex, '') AS sex,
                  nullif(cabin, '') AS cabin, nullif(embarked, '') AS embarked)
FROM passengers"""

NULL_PROFILE = f"{_missing_profile_sql('passengers', _KNOWN_PASSENGERS)} UNION ALL {_missing_profile_sql('patients', _nullify_unmeasured_sql())}"

_VARIANTS = f"""
SELECT 'raw' AS variant, {_render_per_feature("@")} FROM ({_nullify_non_finite_sql("patients")})
UNION ALL SELECT 'nonzero', {_render_per_feature("nullif(@, 0)")} FROM ({_nullify_non_finite_sql("patients")})"""

PATIENT_DESCRIBE = f"""
SELECT column_name AS feature, * EXCLUDE (column_name) FROM ({describe_sql(_VARIANTS, _FEATURES, "variant")})"""

_WELL_MEASURED = f"SELECT * FROM ({_nullify_unmeasured_sql()}) WHERE glucose IS NOT NULL AND bmi IS NOT NULL AND bp IS NOT NULL"

DESCRIBE_BY_MISSING_SKIN = describe_sql(
    f"SELECT *, skin IS NULL AS skin_missing FROM ({_WELL_MEASURED})",
    ["pregnancies", "glucose", "bp", "bmi", "ped", "age", "diagnosis"],
    "skin_missing",
)

SAMPLE_ROWS_TRANSPOSED = transposed_sample_sql(
    _nullify_non_finite_sql("patients"), "patient_id", _COLUMNS, 5
)

DIAGNOSIS_SHARES = """
SELECT if(diagnosis = 1, 'Positive', 'Negative') AS outcome, count(*) AS patient_count,
       100 * count(*) / sum(count(*)) OVER () AS pct
FROM patients WHERE diagnosis IN (0, 1) GROUP BY diagnosis"""

PATIENT_CORRELATION = f"""
SELECT *, coalesce(r > 0.5, false) AS strong FROM ({correlation_matrix_sql(_nullify_unmeasured_sql(), "patient_id", _COLUMNS)})"""

_VALUES = unpivot_sql(_nullify_unmeasured_sql(), "diagnosis", _FEATURES)
_BINNED = binned_counts_sql(
    "feature", f"SELECT column_name, 10, x, diagnosis FROM ({_VALUES})"
)

DIAGNOSIS_RATE_BY_BIN = f"SELECT *, positives / nullif(positives + negatives, 0) AS positive_rate FROM ({_BINNED})"

PATIENT_MEDIAN_FILL = _filled("patients")

FILLED_PATIENT_DESCRIBE = f"SELECT * RENAME (column_name AS feature) FROM ({describe_sql(PATIENT_MEDIAN_FILL, _FEATURES)})"

PATIENT_HAND_CLEAN = f"""
SELECT * EXCLUDE (insulin) REPLACE (coalesce(skin, (SELECT median(skin::DOUBLE) FROM ({_nullify_unmeasured_sql()}))) AS skin)
FROM ({_WELL_MEASURED})"""

_TYPES = {name: "DOUBLE" if name in ("bmi", "ped") else "INT" for name in _COLUMNS}

PATIENT_CSV_LOAD = f"""
WITH texts AS (
    SELECT file_name, line_no, string_split(line_text, ',') AS fields,
           {", ".join(f"nullif(fields[{index}], '') AS {name}" for index, name in enumerate(_COLUMNS, 1))}
    FROM patient_csv WHERE line_text != '')
SELECT file_name, line_no,
       CASE WHEN len(fields) != 9 THEN 'field_count'
            WHEN NOT ({" AND ".join(is_valid_number_sql(name, dtype) for name, dtype in _TYPES.items())}) THEN 'number'
            WHEN try_cast(diagnosis AS INT) NOT IN (0, 1) THEN 'label' ELSE 'ok' END AS status,
       {", ".join(f"if(status = 'ok', {name}, NULL)::{dtype} AS {name}" for name, dtype in _TYPES.items())}
FROM texts"""

TRAIN_TEST_SPLIT = """
SELECT patient_id, diagnosis,
       row_number() OVER (ORDER BY md5('0:' || patient_id), patient_id) <= ceil(count(*) OVER () / 4) AS is_test
FROM patients WHERE diagnosis IN (0, 1)"""

SHUFFLE_SPLITS = f"""
SELECT patient_id, split_no::INT AS split_no,
       row_number() OVER (PARTITION BY split_no ORDER BY md5('0:' || split_no || ':' || patient_id), patient_id)
           <= ceil(count(*) OVER (PARTITION BY split_no) / 4) AS held_out
FROM ({TRAIN_TEST_SPLIT}), range(10) splits(split_no) WHERE NOT is_test"""

_SPLIT = f"""
SELECT patient_id, is_test, {_render_per_feature("@")}, diagnosis
FROM ({PATIENT_MEDIAN_FILL}) JOIN ({TRAIN_TEST_SPLIT}) USING (patient_id, diagnosis)"""
_TRAINING = f"{_SPLIT} WHERE NOT is_test"

STANDARD_SCALE = _standardize_sql(_SPLIT, _TRAINING)

JOINT_SCALE = _standardize_sql(_SPLIT, _SPLIT)

_DISTANCE = f"sqrt({_render_per_feature('(a.@ - b.@) * (a.@ - b.@)', ' + ')})"

KNN_NEIGHBORS = f"""
WITH scaled AS ({STANDARD_SCALE})
SELECT a.patient_id,
       row_number() OVER (PARTITION BY a.patient_id ORDER BY round({_DISTANCE}, 9), b.patient_id)::INT AS neighbor_rank,
       b.patient_id AS neighbor_id, {_DISTANCE} AS distance
FROM scaled a, scaled b WHERE a.is_test AND NOT b.is_test QUALIFY neighbor_rank <= 9"""

KNN_PREDICT = f"""
SELECT t.patient_id, t.diagnosis, count(*) FILTER (voter.diagnosis = 1)::INT AS positive_votes,
       (2 * positive_votes > count(*))::INT AS prediction
FROM ({TRAIN_TEST_SPLIT}) t
LEFT JOIN ({KNN_NEIGHBORS}) USING (patient_id) LEFT JOIN patients voter ON voter.patient_id = neighbor_id
WHERE is_test GROUP BY 1, 2"""


def bayes_scores_sql(table: str, key_cols: str) -> str:
    """Build SQL that scores raw screenings with naive Bayes fitted on the training set, retaining `key_cols`."""
    return f"""
WITH train AS (SELECT * FROM ({STANDARD_SCALE}) WHERE NOT is_test),
smoothing AS (SELECT 1e-9 * coalesce(nullif(greatest({_render_per_feature("var_pop(@)")}), 0), 1) FROM train),
classes AS (
    SELECT diagnosis AS class, count(*) AS n, {_render_per_feature("avg(@) AS mean_@, var_pop(@) + (FROM smoothing) AS variance_@")}
    FROM train GROUP BY diagnosis),
likelihoods AS (
    SELECT {key_cols}, class, ln(n) - ({_render_per_feature("ln(variance_@) + pow(@ - mean_@, 2) / variance_@", " + ")}) / 2 AS score
    FROM ({_standardize_sql(_filled(table), _TRAINING)}), classes)
SELECT {key_cols}, sum(class * weight) / sum(weight) AS probability, (probability > 0.5)::INT AS prediction
FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY {key_cols})) AS weight FROM likelihoods) GROUP BY {key_cols}"""


NAIVE_BAYES_PREDICT = bayes_scores_sql(
    f"(FROM patients WHERE patient_id IN (SELECT patient_id FROM ({TRAIN_TEST_SPLIT}) WHERE is_test))",
    "patient_id, diagnosis",
)

SCORE_REPORT = f"""
WITH split AS ({TRAIN_TEST_SPLIT}),
predictions AS (
    SELECT 'knn' AS model, diagnosis AS y, prediction AS p FROM ({KNN_PREDICT})
    UNION ALL SELECT 'naive_bayes', diagnosis, prediction FROM ({NAIVE_BAYES_PREDICT})
    UNION ALL SELECT 'majority', diagnosis, (SELECT if(avg(diagnosis) > 0.5, 1, 0) FROM split WHERE NOT is_test)
              FROM split WHERE is_test),
fractions AS (
    SELECT model, unnest(['accuracy', 'precision', 'recall', 'f1']) AS metric,
           unnest([sum((y = p)::INT), sum(y * p), sum(y * p), 2 * sum(y * p)]) AS part,
           unnest([count(*), sum(p), sum(y), sum(y + p)]) AS whole
    FROM predictions GROUP BY model)
SELECT model, metric,
       (coalesce((20000 * part + whole) // nullif(2 * whole, 0), 0)::INT * 0.01)::DECIMAL(5,2) AS score_pct
FROM fractions"""

SILHOUETTE_BY_DIAGNOSIS = f"""
WITH scaled AS ({JOINT_SCALE})
SELECT a.patient_id, a.diagnosis,
       avg({_DISTANCE}) FILTER (b.diagnosis = a.diagnosis AND b.patient_id != a.patient_id) AS own_distance,
       avg({_DISTANCE}) FILTER (b.diagnosis != a.diagnosis) AS other_distance,
       coalesce((other_distance - own_distance) / nullif(greatest(own_distance, other_distance), 0), 0) AS silhouette
FROM scaled a, scaled b GROUP BY 1, 2"""
