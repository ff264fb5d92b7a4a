"""Plain SQL statements of what the upload and chart requests return.

Each constant is a self-contained DuckDB query over the raw tables registered as
views under their own names. They restate the rules directly (path parts, CASE
chains, GROUPING SETS, window picks) without the library's code, so tests can
compare each Spark job with an independent statement of the same result.
"""

from __future__ import annotations

from cubeworks.plans.site_cubes import ORDER_CUBES_SQL

# Routing of every stored object: identity from a well-formed path, kind by the first
# matching filename rule, action by kind.
_ROUTED_CTE_TEMPLATE = """
routed_parts AS (
  SELECT o.*, string_split(o.path, '/') AS p FROM {objects} o
),
routed_ident AS (
  SELECT *, (len(p) = 6 AND p[1] = 'site_upload'
             AND len(list_filter(p, lambda x: x = '')) = 0) AS ok FROM routed_parts
),
routed AS (
  SELECT file_id, upload_id, path, modified, "columns",
         CASE WHEN ok THEN p[2] END AS study, CASE WHEN ok THEN p[3] END AS package,
         CASE WHEN ok THEN p[4] END AS site, CASE WHEN ok THEN p[5] END AS version,
         CASE WHEN ok THEN p[6] END AS filename
  FROM routed_ident
),
routed_kind AS (
  SELECT *, CASE
    WHEN filename IS NULL THEN 'error'
    WHEN ends_with(filename, '.archive.parquet') THEN 'archive'
    WHEN ends_with(filename, '.parquet') AND (ends_with(filename, '.meta.parquet')
         OR contains(path, '/discovery__') OR contains(path, '/catalog__')
         OR contains(path, '__meta_')) THEN 'meta'
    WHEN ends_with(filename, '.flat.parquet') THEN 'flat'
    WHEN ends_with(filename, '.annotated_cube.parquet') THEN 'annotated_cube'
    WHEN ends_with(filename, '.cube.parquet') THEN 'cube'
    WHEN ends_with(filename, '.parquet') THEN 'other'
    WHEN ends_with(filename, '.toml') AND study IN ('discovery', 'catalog') THEN 'toml_ignored'
    WHEN ends_with(filename, '.toml') THEN 'manifest'
    ELSE 'error' END AS kind
  FROM routed
)"""
_ROUTED_CTE = _ROUTED_CTE_TEMPLATE.format(objects="stored_objects")

ROUTED_OBJECTS_SQL = f"""
WITH {_ROUTED_CTE}
SELECT file_id, study, package, site, version, filename, kind,
       CASE WHEN kind IN ('archive', 'other', 'toml_ignored') THEN 'drop'
            WHEN kind = 'error' THEN 'error' ELSE 'process' END AS action
FROM routed_kind
"""

_MEMBERS_CTE = """
members AS (
  SELECT DISTINCT upload_id, site, study, version, uploaded_at, m AS member
  FROM (SELECT *, unnest(members) AS m FROM upload_batches) WHERE m IS NOT NULL
),
members_pkg AS (
  SELECT *, CASE WHEN contains(split_part(member, '.', 1), '__')
                 THEN split_part(split_part(member, '.', 1), '__', 2)
                 ELSE split_part(member, '.', 1) END AS package
  FROM members
),
members_path AS (
  SELECT *, 'site_upload/' || study || '/' || package || '/' || site || '/' || version
            || '/' || member AS path
  FROM members_pkg
)"""

UNPACKED_MEMBERS_SQL = f"""
WITH {_MEMBERS_CTE}
SELECT m.upload_id, m.member, m.package, m.path,
       EXISTS (SELECT 1 FROM stored_objects o
               WHERE o.path = m.path AND o.upload_id = m.upload_id) AS arrived
FROM members_path m
"""

EXPECTED_OUTPUTS_SQL = """
WITH kinds AS (SELECT unnest(['cube', 'flat', 'annotated_cube', 'meta']) AS kind),
pairs AS (SELECT b.upload_id, b.members, k.kind FROM upload_batches b, kinds k)
SELECT upload_id, kind,
       list_sort(list_distinct(list_filter(members, lambda m: contains(m, '.' || kind || '.'))))
         AS members,
       CAST(len(list_distinct(list_filter(members, lambda m: contains(m, '.' || kind || '.'))))
            AS BIGINT) AS n
FROM pairs
"""

_VALIDATED_CTE = f"""
{_ROUTED_CTE},
cell_files AS (
  SELECT DISTINCT file_id FROM encounter_cells
  UNION SELECT DISTINCT file_id FROM diagnosis_cells
),
cube_files AS (
  SELECT r.file_id, r.study, r.package, r.site, r.version, r.kind, b.uploaded_at,
         r."columns", list_sort(list_distinct(r."columns")) AS colset,
         CASE WHEN r."columns" IS NULL THEN 'unreadable'
              WHEN r.file_id NOT IN (SELECT file_id FROM cell_files) THEN 'empty'
              WHEN list_contains(r."columns", 'site') THEN 'site_column' END AS pre_reason
  FROM routed_kind r JOIN upload_batches b ON r.upload_id = b.upload_id
  WHERE r.kind IN ('cube', 'annotated_cube')
),
reference_sets AS (
  SELECT study, package, version, colset AS ref_colset FROM (
    SELECT *, row_number() OVER (PARTITION BY study, package, version
                                 ORDER BY uploaded_at, file_id) AS rn
    FROM cube_files WHERE pre_reason IS NULL) WHERE rn = 1
),
validated AS (
  SELECT c.file_id, c.study, c.package, c.site, c.version, c.kind, c.uploaded_at,
         coalesce(c.pre_reason,
                  CASE WHEN c.colset <> r.ref_colset THEN 'schema_drift' END) AS reason
  FROM cube_files c LEFT JOIN reference_sets r USING (study, package, version)
),
contributions AS (
  SELECT study, package, version, site, file_id, uploaded_at, kind FROM (
    SELECT *, row_number() OVER (PARTITION BY study, package, version, site
                                 ORDER BY uploaded_at DESC, file_id DESC) AS rn
    FROM validated WHERE reason IS NULL) WHERE rn = 1
)"""

VALIDATED_UPLOADS_SQL = f"""
WITH {_VALIDATED_CTE}
SELECT file_id, study, package, site, version, uploaded_at, reason IS NULL AS valid, reason
FROM validated
"""

CONTRIBUTIONS_SQL = f"""
WITH {_VALIDATED_CTE}
SELECT study, package, version, site, file_id, uploaded_at FROM contributions
"""

_ENCOUNTER_MERGE_CTE = f"""
{_VALIDATED_CTE},
enc_rows AS (
  SELECT c.study, c.package, c.version, c.site, e.cnt, e.gender, e.age, e.race,
         e.visit_month, e.enc_class, e.inpatient
  FROM encounter_cells e JOIN contributions c ON e.file_id = c.file_id
  WHERE c.kind = 'cube'
),
merged AS (
  SELECT study, package, version, site, CAST(sum(cnt) AS BIGINT) AS cnt, gender, age, race,
         visit_month, enc_class, inpatient
  FROM enc_rows
  GROUP BY GROUPING SETS (
    (study, package, version, site, gender, age, race, visit_month, enc_class, inpatient),
    (study, package, version, gender, age, race, visit_month, enc_class, inpatient))
),
m AS (
  SELECT * FROM merged
  WHERE study = 'core' AND package = 'count_encounter' AND version = '003'
)"""

MERGED_ENCOUNTERS_SQL = f"""
WITH {_ENCOUNTER_MERGE_CTE}
SELECT * FROM merged
"""

MERGED_DIAGNOSES_SQL = f"""
WITH {_VALIDATED_CTE},
dx_rows AS (
  SELECT c.study, c.package, c.version, c.site, d.cnt, d.code, d.code_display,
         d.onset_year, d.gender
  FROM diagnosis_cells d JOIN contributions c ON d.file_id = c.file_id
  WHERE c.kind = 'annotated_cube'
)
SELECT study, package, version, site, CAST(sum(cnt) AS BIGINT) AS cnt, code, code_display,
       onset_year, gender
FROM dx_rows
GROUP BY GROUPING SETS ((study, package, version, site, code, code_display, onset_year, gender),
                        (study, package, version, code, code_display, onset_year, gender))
"""

# Charts over M = core / count_encounter / 003. "level(cols)" means: exactly these
# dimensions present, all others rolled up, and site rolled up.
_ALL_DIMS = ["gender", "age", "race", "visit_month", "enc_class", "inpatient"]


def _level(present: list[str], site_present: bool = False) -> str:
    parts = ["site IS NOT NULL" if site_present else "site IS NULL"]
    parts += [f"{d} IS NOT NULL" if d in present else f"{d} IS NULL" for d in _ALL_DIMS]
    return " AND ".join(parts)


CHART_COUNTS_SQL = f"""
WITH {_ENCOUNTER_MERGE_CTE}
SELECT enc_class AS value, cnt FROM m WHERE {_level(['enc_class'])}
"""

CHART_HIDDEN_FILTER_SQL = f"""
WITH {_ENCOUNTER_MERGE_CTE}
SELECT enc_class AS value, CAST(sum(cnt) AS BIGINT) AS cnt FROM m
WHERE {_level(['enc_class', 'gender'])} AND gender LIKE 'female'
GROUP BY enc_class
"""

CHART_STRATIFIED_SQL = f"""
WITH {_ENCOUNTER_MERGE_CTE}
SELECT race AS stratum, enc_class AS value, cnt FROM m WHERE {_level(['enc_class', 'race'])}
"""

CHART_TOTALS_SQL = f"""
WITH {_ENCOUNTER_MERGE_CTE},
s AS (SELECT race AS stratum, enc_class AS value, cnt FROM m
      WHERE {_level(['enc_class', 'race'])}),
t AS (SELECT enc_class AS value, cnt AS total FROM m WHERE {_level(['enc_class'])})
SELECT s.stratum, s.value, s.cnt, t.total FROM s LEFT JOIN t USING (value)
"""

CHART_SERIES_SQL = f"""
WITH {_ENCOUNTER_MERGE_CTE},
s AS (SELECT race AS stratum, enc_class AS value, cnt FROM m
      WHERE {_level(['enc_class', 'race'])}),
t AS (SELECT enc_class AS value, cnt AS total FROM m WHERE {_level(['enc_class'])}),
st AS (SELECT s.stratum, s.value, s.cnt, t.total FROM s LEFT JOIN t USING (value))
SELECT stratum, list_sort(list({{'value': value, 'cnt': cnt}})) AS "rows",
       (SELECT CAST(count(*) AS BIGINT) FROM st) AS row_count,
       (SELECT CAST(sum(total) AS BIGINT) FROM (SELECT DISTINCT value, total FROM st)) AS total_count
FROM st GROUP BY stratum
"""

CHART_BY_SITE_SQL = f"""
WITH {_ENCOUNTER_MERGE_CTE}
SELECT site AS stratum, gender AS value, cnt FROM m WHERE {_level(['gender'], True)}
"""

CHART_OR_GROUPS_SQL = f"""
WITH {_ENCOUNTER_MERGE_CTE}
SELECT enc_class AS value, CAST(sum(cnt) AS BIGINT) AS cnt FROM m
WHERE {_level(['enc_class', 'gender', 'inpatient', 'age'])}
  AND ((gender LIKE 'female' AND inpatient) OR (gender LIKE 'male' AND age >= 60))
GROUP BY enc_class
"""

CHART_MIXED_LEVELS_SQL = f"""
WITH {_ENCOUNTER_MERGE_CTE}
SELECT enc_class AS value, CAST(sum(cnt) AS BIGINT) AS cnt FROM m
WHERE site IS NULL AND enc_class IS NOT NULL AND race IS NULL AND visit_month IS NULL
  AND ((coalesce(gender LIKE 'female', false) AND coalesce(inpatient, false))
       OR (coalesce(gender LIKE 'male', false) AND coalesce(age >= 60, false)))
GROUP BY enc_class
"""

CHART_MISSING_BUCKET_SQL = f"""
WITH {_ENCOUNTER_MERGE_CTE}
SELECT visit_month AS value, cnt FROM m
WHERE {_level(['visit_month'])}
  AND (lower(visit_month) = '<none>'
       OR date_trunc('month', TRY_CAST(visit_month AS TIMESTAMP)) >= TIMESTAMP '2024-01-01')
"""

CHART_NONE_ALIAS_SQL = f"""
WITH {_ENCOUNTER_MERGE_CTE}
SELECT enc_class AS value, CAST(sum(cnt) AS BIGINT) AS cnt FROM m
WHERE {_level(['enc_class', 'gender'])} AND gender LIKE '<none>'
GROUP BY enc_class
"""


def _predicate_chart(column: str, cases: list[tuple[str, str]]) -> str:
    """One chart per (predicate name, SQL condition on ``column``), hidden filter."""
    level = _level(["enc_class", column])
    arms = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS predicate, enc_class AS value, CAST(sum(cnt) AS BIGINT) AS cnt "
        f"FROM m WHERE {level} AND ({cond}) GROUP BY enc_class"
        for name, cond in cases)
    return f"WITH {_ENCOUNTER_MERGE_CTE}\n{arms}\n"


CHART_FILTER_LIKE_SQL = _predicate_chart("race", [
    ("strEq", "race LIKE 'White'"), ("strContains", "race LIKE '%Islander%'"),
    ("strStartsWith", "race LIKE 'Am%%'"), ("strEndsWith", "race LIKE '%Asian'")])

CHART_FILTER_NOT_LIKE_SQL = _predicate_chart("race", [
    ("strNotEq", "NOT race LIKE 'White'"), ("strNotContains", "NOT race LIKE '%or%'"),
    ("strNotStartsWith", "NOT race LIKE 'A%'"), ("strNotEndsWith", "NOT race LIKE '%Other'")])

CHART_FILTER_REGEX_SQL = _predicate_chart("race", [
    ("matches", "regexp_matches(race, '^(White|Asian)$')"),
    ("notMatches", "NOT regexp_matches(race, 'an')")])

CHART_FILTER_CI_SQL = _predicate_chart("race", [
    ("strEqCI", "regexp_matches(race, '(?i)^white$')"),
    ("strContainsCI", "regexp_matches(race, '(?i)ISLAND')"),
    ("strStartsWithCI", "regexp_matches(race, '(?i)^black')"),
    ("strEndsWithCI", "regexp_matches(race, '(?i)NATIVE$')"),
    ("matchesCI", "regexp_matches(race, '(?i)AS(IAN)?')")])

CHART_FILTER_NOT_CI_SQL = _predicate_chart("race", [
    ("strNotEqCI", "NOT regexp_matches(race, '(?i)^WHITE$')"),
    ("strNotContainsCI", "NOT regexp_matches(race, '(?i)AMERICAN')"),
    ("strNotStartsWithCI", "NOT regexp_matches(race, '(?i)^other')"),
    ("strNotEndsWithCI", "NOT regexp_matches(race, '(?i)asian$')"),
    ("notMatchesCI", "NOT regexp_matches(race, '(?i)WHITE|ASIAN')")])

CHART_FILTER_NONE_SQL = _predicate_chart("gender", [
    ("isNone", "lower(gender) = '<none>'"), ("isNotNone", "NOT lower(gender) = '<none>'")])

_T = "TRY_CAST(visit_month AS TIMESTAMP)"


def _dates(unit: str, values: list[str]) -> list[tuple[str, str]]:
    u = unit.lower()
    left = _T if u == "day" else f"date_trunc('{u}', {_T})"
    names = [f"same{unit}", f"same{unit}OrBefore", f"same{unit}OrAfter", f"before{unit}",
             f"after{unit}"]
    ops = ["=", "<=", ">=", "<", ">"]
    return [(n, f"{left} {op} date_trunc('{u}', TIMESTAMP '{v}')")
            for n, op, v in zip(names, ops, values)]


CHART_FILTER_DAY_SQL = _predicate_chart("visit_month", _dates(
    "Day", ["2024-03-01", "2023-06-01", "2025-06-01", "2023-03-01", "2025-10-01"]))
CHART_FILTER_WEEK_SQL = _predicate_chart("visit_month", _dates(
    "Week", ["2024-02-29", "2023-06-07", "2025-05-28", "2023-03-01", "2025-09-30"]))
CHART_FILTER_MONTH_SQL = _predicate_chart("visit_month", _dates(
    "Month", ["2024-03-15", "2023-06-30", "2025-06-02", "2023-03-31", "2025-10-01"]))
CHART_FILTER_YEAR_SQL = _predicate_chart("visit_month", _dates(
    "Year", ["2024-07-04", "2023-12-31", "2025-01-01", "2024-06-01", "2024-06-01"]))

CHART_FILTER_BOOL_SQL = _predicate_chart("inpatient", [
    ("isTrue", "inpatient"), ("isNotTrue", "NOT inpatient"), ("isFalse", "NOT inpatient"),
    ("isNotFalse", "inpatient")])

CHART_FILTER_NUMERIC_SQL = _predicate_chart("age", [
    ("eq", "age = 40"), ("ne", "age <> 40"), ("gt", "age > 60"), ("gte", "age >= 60"),
    ("lt", "age < 20"), ("lte", "age <= 20")])

CHART_FILTER_NULL_SQL = f"""
WITH {_ENCOUNTER_MERGE_CTE}
SELECT 'isNull' AS predicate, enc_class AS value, CAST(sum(cnt) AS BIGINT) AS cnt FROM m
WHERE {_level(['enc_class'])} GROUP BY enc_class
UNION ALL
SELECT 'isNotNull' AS predicate, enc_class AS value, CAST(sum(cnt) AS BIGINT) AS cnt FROM m
WHERE {_level(['enc_class', 'gender'])} GROUP BY enc_class
"""

UPLOAD_LEDGER_SQL = """
WITH keys AS (SELECT DISTINCT site, study, package, version FROM ledger_deltas),
latest AS (
  SELECT site, study, package, version, field, value FROM (
    SELECT *, row_number() OVER (PARTITION BY site, study, package, version, field
                                 ORDER BY seq DESC) AS rn
    FROM ledger_deltas WHERE value IS NOT NULL) WHERE rn = 1
)
SELECT k.site, k.study, k.package, k.version,
  (SELECT value FROM latest l WHERE l.site = k.site AND l.study = k.study
     AND l.package = k.package AND l.version = k.version AND l.field = 'last_upload')
     AS last_upload,
  (SELECT value FROM latest l WHERE l.site = k.site AND l.study = k.study
     AND l.package = k.package AND l.version = k.version AND l.field = 'last_data_update')
     AS last_data_update,
  (SELECT value FROM latest l WHERE l.site = k.site AND l.study = k.study
     AND l.package = k.package AND l.version = k.version AND l.field = 'last_aggregation')
     AS last_aggregation,
  (SELECT value FROM latest l WHERE l.site = k.site AND l.study = k.study
     AND l.package = k.package AND l.version = k.version AND l.field = 'last_error')
     AS last_error,
  (SELECT value FROM latest l WHERE l.site = k.site AND l.study = k.study
     AND l.package = k.package AND l.version = k.version AND l.field = 'deleted')
     AS deleted
FROM keys k
"""

UPLOAD_COMPLETENESS_SQL = f"""
WITH {_MEMBERS_CTE},
expected AS (
  SELECT * FROM members_path
  WHERE contains(member, '.cube.') OR contains(member, '.annotated_cube.')
     OR contains(member, '.flat.')
),
judged AS (
  SELECT e.upload_id, e.member,
         EXISTS (SELECT 1 FROM stored_objects o
                 WHERE o.upload_id = e.upload_id AND o.path = e.path
                   AND epoch_us(o.modified) - epoch_us(e.uploaded_at) >= 0
                   AND epoch_us(o.modified) - epoch_us(e.uploaded_at) < 300000000) AS on_time
  FROM expected e
)
SELECT b.upload_id, b.site, b.study, b.version,
       CAST(count(j.member) AS BIGINT) AS n_expected,
       CAST(count(j.member) FILTER (WHERE j.on_time) AS BIGINT) AS n_on_time,
       count(j.member) = count(j.member) FILTER (WHERE j.on_time) AS complete
FROM upload_batches b LEFT JOIN judged j ON j.upload_id = b.upload_id
GROUP BY b.upload_id, b.site, b.study, b.version
"""

STUDY_PERIODS_SQL = f"""
WITH {_ROUTED_CTE},
rows0 AS (SELECT DISTINCT file_id, row_index, min_date, max_date FROM period_rows),
files AS (
  SELECT * FROM routed_kind
  WHERE kind = 'meta' AND "columns" IS NOT NULL AND site IS NOT NULL
    AND file_id IN (SELECT file_id FROM period_rows)
),
picked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY site, study, version
                                 ORDER BY modified DESC, path, file_id) AS rn
    FROM files) WHERE rn = 1
)
SELECT p.site, p.study, p.version, r.min_date AS earliest_date, r.max_date AS latest_date,
       p.modified AS last_data_update
FROM picked p LEFT JOIN rows0 r ON r.file_id = p.file_id AND r.row_index = 0
"""

_CURRENT_FLATS_CTE = f"""
{_ROUTED_CTE},
flats AS (
  SELECT r.study, r.package, r.site, r.version, r.file_id, b.uploaded_at
  FROM routed_kind r JOIN upload_batches b ON r.upload_id = b.upload_id
  WHERE r.kind = 'flat' AND r."columns" IS NOT NULL
),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY study, package, site, version
                                 ORDER BY uploaded_at DESC, file_id DESC) AS rn
    FROM flats) WHERE rn = 1
)"""

CURRENT_FLAT_ROWS_SQL = f"""
WITH {_CURRENT_FLATS_CTE}
SELECT c.study, c.package, c.site, c.version, f.file_id, f.resource, f.subgroup,
       f.numerator, f.denominator, f.percentage
FROM flat_rows f JOIN cur c ON f.file_id = c.file_id
"""

LATEST_PACKAGE_VERSION_SQL = f"""
WITH {_VALIDATED_CTE},
versions AS (SELECT DISTINCT study, package, version FROM contributions),
ranked AS (
  SELECT study, package, version, row_number() OVER (
    PARTITION BY study, package
    ORDER BY length(ltrim(version, '0')) DESC, ltrim(version, '0') DESC,
             length(version) DESC) AS rn
  FROM versions WHERE regexp_full_match(version, '[0-9]+')
)
SELECT p.study, p.package, r.version
FROM (SELECT DISTINCT study, package FROM versions) p
LEFT JOIN ranked r ON r.study = p.study AND r.package = p.package AND r.rn = 1
"""

RETRACTION_PLAN_SQL = f"""
WITH {_VALIDATED_CTE},
target AS (SELECT site FROM upload_batches ORDER BY uploaded_at, upload_id LIMIT 1),
mine AS (SELECT DISTINCT study, package, version FROM contributions
         WHERE study = 'core' AND site = (SELECT site FROM target))
SELECT m.study, m.package, m.version,
       CASE WHEN EXISTS (SELECT 1 FROM contributions c WHERE c.study = m.study
                         AND c.package = m.package AND c.version = m.version
                         AND c.site <> (SELECT site FROM target))
            THEN 'regenerate' ELSE 'delete' END AS action
FROM mine m
"""

QUARANTINED_UPLOADS_SQL = f"""
WITH {_VALIDATED_CTE}
SELECT file_id, study, package, site, version, uploaded_at, reason,
       'last_error' AS field, uploaded_at AS value
FROM validated WHERE reason IS NOT NULL
"""

DISTINCT_DELTAS_SQL = "SELECT DISTINCT * FROM ledger_deltas"

# The download of core__count_encounter__003 as text: numbers in plain decimal,
# booleans as True and False, NULL as an empty field (read back as NULL).
EXPORTED_ENCOUNTERS_SQL = f"""
WITH {_ENCOUNTER_MERGE_CTE}
SELECT CAST(cnt AS VARCHAR) AS cnt, gender, CAST(age AS VARCHAR) AS age, race, visit_month,
       enc_class, CASE WHEN inpatient THEN 'True' WHEN NOT inpatient THEN 'False' END AS inpatient,
       site
FROM m
"""

EXPORTED_ENCOUNTER_RECORDS_SQL = f"""
WITH {_ENCOUNTER_MERGE_CTE}
SELECT cnt, gender, age, race, visit_month, enc_class, inpatient, site FROM m
"""

_RETRACTED_PREFIX = """
target AS (SELECT site FROM upload_batches ORDER BY uploaded_at, upload_id LIMIT 1),
gone AS (
  SELECT file_id FROM (SELECT file_id, path, string_split(path, '/') AS p FROM stored_objects)
  WHERE len(p) = 6 AND p[1] = 'site_upload' AND len(list_filter(p, lambda x: x = '')) = 0
    AND p[2] = 'core' AND p[4] = (SELECT site FROM target)
    AND (ends_with(p[6], '.cube.parquet') OR ends_with(p[6], '.annotated_cube.parquet'))
    AND NOT ends_with(p[6], '.archive.parquet') AND NOT ends_with(p[6], '.meta.parquet')
    AND NOT ends_with(p[6], '.flat.parquet') AND NOT contains(path, '/discovery__')
    AND NOT contains(path, '/catalog__') AND NOT contains(path, '__meta_')
),
kept AS (SELECT * FROM stored_objects WHERE file_id NOT IN (SELECT file_id FROM gone)),"""

# Encounter aggregates of study core merged without the earliest uploader's cube files.
RETRACTED_SITE_SQL = ("WITH " + _RETRACTED_PREFIX
                      + _ENCOUNTER_MERGE_CTE.replace(_ROUTED_CTE,
                                                     _ROUTED_CTE_TEMPLATE.format(objects="kept"))
                      + "\nSELECT * FROM merged WHERE study = 'core'\n")

# Column profiles: every column of every aggregate (and current flat table) unpivoted to
# text, counted distinct; the logical type follows from the column's name and type.
_PROFILE_CTE = f"""
{_ENCOUNTER_MERGE_CTE},
dx_rows AS (
  SELECT c.study, c.package, c.version, c.site, d.cnt, d.code, d.code_display,
         d.onset_year, d.gender
  FROM diagnosis_cells d JOIN contributions c ON d.file_id = c.file_id
  WHERE c.kind = 'annotated_cube'
),
merged_dx AS (
  SELECT study, package, version, site, sum(cnt) AS cnt, code, code_display, onset_year, gender
  FROM dx_rows
  GROUP BY GROUPING SETS ((study, package, version, site, code, code_display, onset_year, gender),
                          (study, package, version, code, code_display, onset_year, gender))
),
enc_long AS (
  SELECT study || '__' || package || '__' || version AS table_id, c.* FROM merged,
  LATERAL (VALUES ('cnt', 'integer', NULL), ('site', 'string', site),
                  ('gender', 'string', gender), ('age', 'integer', CAST(age AS VARCHAR)),
                  ('race', 'string', race), ('visit_month', 'month', visit_month),
                  ('enc_class', 'string', enc_class),
                  ('inpatient', 'boolean', CAST(inpatient AS VARCHAR))) c("column", type, value)
),
dx_long AS (
  SELECT study || '__' || package || '__' || version AS table_id, c.* FROM merged_dx,
  LATERAL (VALUES ('cnt', 'integer', NULL), ('site', 'string', site),
                  ('code', 'string', code), ('code_display', 'string', code_display),
                  ('onset_year', 'year', onset_year), ('gender', 'string', gender))
          c("column", type, value)
),
aggregate_profiles AS (
  SELECT table_id, "column", type,
         CASE WHEN starts_with("column", 'cnt') THEN NULL
              ELSE CAST(count(DISTINCT value) AS BIGINT) END AS distinct_values_count
  FROM (SELECT * FROM enc_long UNION ALL SELECT * FROM dx_long)
  GROUP BY table_id, "column", type
),
aggregate_totals AS (
  SELECT study || '__' || package || '__' || version AS table_id,
         study, package, version, CAST(max(cnt) AS BIGINT) AS total
  FROM (SELECT study, package, version, cnt FROM merged
        UNION ALL SELECT study, package, version, cnt FROM merged_dx)
  GROUP BY study, package, version
),
flat_files AS (
  SELECT r.study, r.package, r.site, r.version, r.file_id, b.uploaded_at
  FROM routed_kind r JOIN upload_batches b ON r.upload_id = b.upload_id
  WHERE r.kind = 'flat' AND r."columns" IS NOT NULL
),
flat_current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY study, package, site, version
                                 ORDER BY uploaded_at DESC, file_id DESC) AS rn
    FROM flat_files) WHERE rn = 1
),
flat_data AS (
  SELECT c.study || '__' || c.package || '__' || c.site || '__' || c.version AS table_id,
         c.study, c.package, c.site, c.version, f.*
  FROM flat_rows f JOIN flat_current c ON f.file_id = c.file_id
),
flat_long AS (
  SELECT table_id, c.* FROM flat_data,
  LATERAL (VALUES ('resource', 'string', resource), ('subgroup', 'string', subgroup),
                  ('numerator', 'integer', CAST(numerator AS VARCHAR)),
                  ('denominator', 'integer', CAST(denominator AS VARCHAR)),
                  ('percentage', 'float', CAST(percentage AS VARCHAR))) c("column", type, value)
),
flat_profiles AS (
  SELECT table_id, "column", type, CAST(count(DISTINCT value) AS BIGINT) AS distinct_values_count
  FROM flat_long GROUP BY table_id, "column", type
),
flat_totals AS (
  SELECT table_id, study, package, site, version, CAST(count(*) AS BIGINT) AS total
  FROM flat_data GROUP BY table_id, study, package, site, version
),
package_catalog AS (
  SELECT table_id AS id, study, package AS name, version, CAST(NULL AS VARCHAR) AS site,
         CAST(NULL AS VARCHAR) AS type, total FROM aggregate_totals
  UNION ALL
  SELECT table_id AS id, study, package || '__' || site AS name, version, site,
         'flat' AS type, total FROM flat_totals
)"""

AGGREGATE_PROFILES_SQL = f"WITH {_PROFILE_CTE}\nSELECT * FROM aggregate_profiles\n"

ALL_PROFILES_SQL = f"""
WITH {_PROFILE_CTE}
SELECT p.table_id, p."column", p.type, p.distinct_values_count, t.total
FROM aggregate_profiles p JOIN aggregate_totals t USING (table_id)
UNION ALL
SELECT p.table_id, p."column", p.type, p.distinct_values_count, t.total
FROM flat_profiles p JOIN flat_totals t USING (table_id)
"""

PACKAGE_CATALOG_SQL = f"WITH {_PROFILE_CTE}\nSELECT * FROM package_catalog\n"

PACKAGES_NAMED_SQL = (f"WITH {_PROFILE_CTE}\n"
                      "SELECT * FROM package_catalog WHERE name = 'count_encounter'\n")

CATALOG_WITHOUT_DROPPED_SQL = (
    f"WITH {_PROFILE_CTE}\nSELECT * FROM package_catalog\n"
    "WHERE NOT (site IS NULL AND study = 'resp_watch' AND version = '099')\n")

CHART_DX_DISPLAY_SQL = f"""
WITH {_PROFILE_CTE}
SELECT code AS value, CAST(sum(cnt) AS BIGINT) AS cnt FROM merged_dx
WHERE study = 'core' AND package = 'count_dx' AND version = '003' AND site IS NULL
  AND code IS NOT NULL AND code_display IS NOT NULL AND onset_year IS NULL AND gender IS NULL
  AND regexp_matches(code_display, '(?i)ÜBERLASTUNG')
GROUP BY code
"""

STUDY_BUNDLE_SQL = f"""
WITH {_PROFILE_CTE},
core_rows AS (
  SELECT study, package, version FROM merged WHERE study = 'core'
  UNION ALL SELECT study, package, version FROM merged_dx WHERE study = 'core'
),
top_version AS (
  SELECT version FROM (SELECT DISTINCT version FROM core_rows)
  WHERE regexp_full_match(version, '[0-9]+')
  ORDER BY length(ltrim(version, '0')) DESC, ltrim(version, '0') DESC, length(version) DESC
  LIMIT 1
)
SELECT study || '__' || package || '__' || version AS table_id, CAST(count(*) AS BIGINT) AS n_rows
FROM core_rows WHERE version = (SELECT version FROM top_version)
GROUP BY study, package, version
"""

# The site a lookup defaults to: the site of the earliest upload batch.
_FIRST_UPLOADER = "(SELECT site FROM upload_batches ORDER BY uploaded_at, upload_id LIMIT 1)"

FIRST_UPLOADER_STATUS_SQL = (f"SELECT * FROM ({UPLOAD_LEDGER_SQL}) WHERE site = "
                             f"{_FIRST_UPLOADER}")
FIRST_UPLOADER_PERIODS_SQL = (f"SELECT * FROM ({STUDY_PERIODS_SQL}) WHERE site = "
                              f"{_FIRST_UPLOADER}")
PERIODS_WITHOUT_FIRST_UPLOADER_SQL = (
    f"SELECT * FROM ({STUDY_PERIODS_SQL}) "
    f"WHERE NOT (study = 'core' AND site = {_FIRST_UPLOADER})")

REPROCESSED_SITE_SQL = f"""
WITH {_ENCOUNTER_MERGE_CTE},
fed AS (SELECT DISTINCT study, package, version FROM contributions
        WHERE site = {_FIRST_UPLOADER})
SELECT m.* FROM merged m JOIN fed USING (study, package, version)
"""

COMPLETENESS_SIGNALS_SQL = f"""
WITH {_MEMBERS_CTE},
expected AS (
  SELECT * FROM members_path
  WHERE contains(member, '.cube.') OR contains(member, '.annotated_cube.')
     OR contains(member, '.flat.')
),
landed AS (
  SELECT e.upload_id, e.member, max(o.modified) AS landed_at
  FROM expected e JOIN stored_objects o ON o.upload_id = e.upload_id AND o.path = e.path
  WHERE epoch_us(o.modified) - epoch_us(e.uploaded_at) >= 0
    AND epoch_us(o.modified) - epoch_us(e.uploaded_at) < 300000000
  GROUP BY e.upload_id, e.member
),
per_batch AS (
  SELECT b.upload_id, b.uploaded_at,
         (SELECT count(*) FROM expected e WHERE e.upload_id = b.upload_id) AS n_expected,
         (SELECT count(*) FROM landed l WHERE l.upload_id = b.upload_id) AS n_on_time,
         (SELECT max(landed_at) FROM landed l WHERE l.upload_id = b.upload_id) AS last_at
  FROM upload_batches b
)
SELECT upload_id,
       CASE WHEN n_on_time = n_expected THEN 'complete' ELSE 'expired' END AS status,
       CASE WHEN n_on_time = n_expected THEN coalesce(last_at, uploaded_at)
            ELSE uploaded_at + INTERVAL 600 SECOND END AS "at"
FROM per_batch
"""

# Query name -> SQL restating its result.
# Status updates of every processing outcome, folded: each time is the greatest one.
LEDGER_FROM_UPLOADS_SQL = f"""
WITH {_VALIDATED_CTE},
judged AS (
  SELECT r.site, r.study, r.package, r.version, r.kind, r.modified, r."columns",
         v.file_id IS NOT NULL AS is_cube, v.reason IS NULL AS valid
  FROM routed_kind r LEFT JOIN validated v USING (file_id)
  WHERE r.kind IN ('meta', 'flat', 'cube', 'annotated_cube', 'error') AND r.filename IS NOT NULL
),
merged AS (
  SELECT study, package, version, max(modified) AS merged_at
  FROM judged WHERE is_cube GROUP BY ALL
)
SELECT site, study, package, version, max(modified) AS last_upload,
       max(modified) FILTER ((is_cube AND valid) OR (kind = 'flat' AND "columns" IS NOT NULL))
         AS last_data_update,
       CASE WHEN bool_or(is_cube AND valid) THEN any_value(merged_at) END AS last_aggregation,
       max(modified) FILTER ((is_cube AND NOT valid) OR kind = 'error') AS last_error
FROM judged LEFT JOIN merged USING (study, package, version)
GROUP BY site, study, package, version
"""

# Percentages refer to the strata that pass the filter.
CHART_STRATIFIED_FILTERED_SQL = f"""
SELECT stratum, value, cnt, CAST(sum(cnt) OVER (PARTITION BY value) AS BIGINT) AS total
FROM ({CHART_STRATIFIED_SQL}) WHERE lower(stratum) <> '<none>'
"""

SITE_BUNDLE_SQL = f"""
WITH {_PROFILE_CTE},
both_kinds AS (
  SELECT study, package, version, site, cnt FROM merged WHERE study = 'core'
  UNION ALL SELECT study, package, version, site, cnt FROM merged_dx WHERE study = 'core'
),
top_version AS (
  SELECT version FROM (SELECT DISTINCT version FROM both_kinds)
  WHERE regexp_full_match(version, '[0-9]+')
  ORDER BY length(ltrim(version, '0')) DESC, ltrim(version, '0') DESC, length(version) DESC LIMIT 1
)
SELECT study || '__' || package || '__' || version AS table_id, count(*) AS n_rows, max(cnt) AS total
FROM both_kinds WHERE version = (SELECT version FROM top_version)
  AND site = (SELECT site FROM contributions WHERE study = 'core' AND version = (SELECT version FROM top_version)
              ORDER BY uploaded_at DESC, file_id DESC LIMIT 1)
GROUP BY study, package, version
"""

FLAT_EXPORTS_SQL = f"""
SELECT study || '__' || package || '__' || site || '__' || version AS table_id, resource, nullif(subgroup, '') AS subgroup,
       CAST(numerator AS VARCHAR) AS numerator, CAST(denominator AS VARCHAR) AS denominator,
       CAST(percentage AS VARCHAR) AS percentage
FROM ({CURRENT_FLAT_ROWS_SQL})
"""

# A current file without rows keeps its columns, with counts of 0.
FLAT_PROFILES_SQL = f"WITH {_CURRENT_FLATS_CTE}" + " UNION ALL ".join(f"""
SELECT study || '__' || package || '__' || site || '__' || version AS table_id, '{name}' AS "column",
       '{kind}' AS type, count(DISTINCT f.{name}) AS distinct_values_count, count(f.file_id) AS total
FROM cur c LEFT JOIN flat_rows f ON f.file_id = c.file_id GROUP BY study, package, site, version
""" for name, kind in [("resource", "string"), ("subgroup", "string"), ("numerator", "integer"),
                       ("denominator", "integer"), ("percentage", "float")])

BY_QUERY = {
    "profile_flat_columns": FLAT_PROFILES_SQL,
    "chart_stratified_filtered": CHART_STRATIFIED_FILTERED_SQL,
    "export_site_bundle": SITE_BUNDLE_SQL,
    "export_flat_table": FLAT_EXPORTS_SQL,
    "build_site_cubes": ORDER_CUBES_SQL,
    "upload_to_ledger": LEDGER_FROM_UPLOADS_SQL,
    "ingest_upload_batches": ROUTED_OBJECTS_SQL,
    "unpack_members": UNPACKED_MEMBERS_SQL,
    "expected_outputs": EXPECTED_OUTPUTS_SQL,
    "validate_cube_uploads": VALIDATED_UPLOADS_SQL,
    "select_contributions": CONTRIBUTIONS_SQL,
    "merge_encounter_aggregates": MERGED_ENCOUNTERS_SQL,
    "merge_diagnosis_aggregates": MERGED_DIAGNOSES_SQL,
    "chart_counts": CHART_COUNTS_SQL,
    "chart_hidden_filter": CHART_HIDDEN_FILTER_SQL,
    "chart_stratified": CHART_STRATIFIED_SQL,
    "chart_totals": CHART_TOTALS_SQL,
    "chart_series": CHART_SERIES_SQL,
    "export_study_bundle": STUDY_BUNDLE_SQL,
    "chart_by_site": CHART_BY_SITE_SQL,
    "chart_or_groups": CHART_OR_GROUPS_SQL,
    "chart_mixed_levels": CHART_MIXED_LEVELS_SQL,
    "chart_missing_bucket": CHART_MISSING_BUCKET_SQL,
    "chart_none_alias": CHART_NONE_ALIAS_SQL,
    "chart_filter_like": CHART_FILTER_LIKE_SQL,
    "chart_filter_not_like": CHART_FILTER_NOT_LIKE_SQL,
    "chart_filter_regex": CHART_FILTER_REGEX_SQL,
    "chart_filter_ci": CHART_FILTER_CI_SQL,
    "chart_filter_not_ci": CHART_FILTER_NOT_CI_SQL,
    "chart_filter_none": CHART_FILTER_NONE_SQL,
    "chart_filter_day": CHART_FILTER_DAY_SQL,
    "chart_filter_week": CHART_FILTER_WEEK_SQL,
    "chart_filter_month": CHART_FILTER_MONTH_SQL,
    "chart_filter_year": CHART_FILTER_YEAR_SQL,
    "chart_filter_bool": CHART_FILTER_BOOL_SQL,
    "chart_filter_null": CHART_FILTER_NULL_SQL,
    "chart_filter_numeric": CHART_FILTER_NUMERIC_SQL,
    "fold_upload_ledger": UPLOAD_LEDGER_SQL,
    "check_upload_completeness": UPLOAD_COMPLETENESS_SQL,
    "refresh_study_periods": STUDY_PERIODS_SQL,
    "publish_flat_tables": CURRENT_FLAT_ROWS_SQL,
    "latest_package_version": LATEST_PACKAGE_VERSION_SQL,
    "retraction_plan": RETRACTION_PLAN_SQL,
    "export_aggregate_csv": EXPORTED_ENCOUNTERS_SQL,
    "export_aggregate_pipe": EXPORTED_ENCOUNTERS_SQL,
    "export_aggregate_json": EXPORTED_ENCOUNTER_RECORDS_SQL,
    "upload_to_chart": CHART_COUNTS_SQL,
    "upload_to_export": EXPORTED_ENCOUNTERS_SQL,
    "stream_upload_to_catalog": PACKAGE_CATALOG_SQL,
    "stream_merge_aggregates": MERGED_ENCOUNTERS_SQL,
    "stream_upload_ledger": UPLOAD_LEDGER_SQL,
    "stream_dedup_deltas": DISTINCT_DELTAS_SQL,
    "retract_site": RETRACTED_SITE_SQL,
    "upload_quarantine": QUARANTINED_UPLOADS_SQL,
    "reprocess_site": REPROCESSED_SITE_SQL,
    "stream_upload_completeness": COMPLETENESS_SIGNALS_SQL,
    "upload_status": FIRST_UPLOADER_STATUS_SQL,
    "find_periods": FIRST_UPLOADER_PERIODS_SQL,
    "retract_periods": PERIODS_WITHOUT_FIRST_UPLOADER_SQL,
    "chart_dx_display": CHART_DX_DISPLAY_SQL,
    "profile_aggregate_columns": AGGREGATE_PROFILES_SQL,
    "rebuild_profiles": ALL_PROFILES_SQL,
    "build_package_catalog": PACKAGE_CATALOG_SQL,
    "find_packages": PACKAGES_NAMED_SQL,
    "drop_aggregates": CATALOG_WITHOUT_DROPPED_SQL,
}
