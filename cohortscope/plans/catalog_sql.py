"""Reference SQL (DuckDB dialect) for the catalogue queries SQL can state.

Each constant computes the same rows as the catalogue function of the same
name, over views named after the source tables, for every class end date.
They are plain SQL written from the rules of each query, used to check the
Spark plans (which prune, broadcast, salt and rank differently).  Queries
that need the JSON field rules, approximate sketches or a stored table have
no entry.
"""

_DUE = """
due AS (
  SELECT id AS class_id, program_id, user_id, kind, started_at, finished_at
  FROM cohort_classes
  WHERE kind IN (0, 2) AND aasm_state = 'finished' AND finished_at IS NOT NULL
),
enr AS (
  SELECT p.class_id, p.client_id, d.program_id, d.user_id, d.started_at, d.finished_at
  FROM (SELECT DISTINCT group_class_id AS class_id, client_id FROM class_orders
        WHERE aasm_state = 'registered') p
  JOIN due d USING (class_id)
),
ext AS (
  SELECT group_class_id AS class_id, client_id,
         CAST(SUM(COALESCE(datediff('day', start_date, finish_date), 0)) AS BIGINT) AS leave_days
  FROM service_leaves GROUP BY 1, 2
),
enr_ext AS (
  SELECT e.*, CAST(COALESCE(7 * FLOOR(x.leave_days / 7.0), 0) AS INTEGER) AS extension_days
  FROM enr e LEFT JOIN ext x USING (class_id, client_id)
),
clean AS (
  SELECT client_id, date, key,
         replace(COALESCE(CAST(number_value AS VARCHAR), string_value), '''', '') AS value,
         CAST(COALESCE(source, -1) AS INTEGER) AS source,
         COALESCE(measurement_id, 0) AS by_measurements,
         created_at, updated_at
  FROM body_entries
  WHERE NOT (number_value IS NULL AND string_value IS NULL)
    AND NOT ends_with(key, 'min') AND NOT ends_with(key, 'max')
)
"""

_ORDER = "created_at DESC NULLS FIRST, updated_at DESC NULLS FIRST, by_measurements DESC, source DESC, value DESC"

FINISHED_COHORTS = "WITH " + _DUE + "SELECT * FROM due"

CLASS_ENROLMENTS = "WITH " + _DUE + "SELECT class_id, client_id, program_id, user_id, started_at, finished_at FROM enr"

CLEAN_READINGS = "WITH " + _DUE + "SELECT * FROM clean"

LEAVE_EXTENSION = (
    "WITH "
    + _DUE
    + "SELECT class_id, client_id, leave_days, CAST(7 * FLOOR(leave_days / 7.0) AS INTEGER) AS extension_days FROM ext"
)

ENROLMENT_WINDOWS = (
    "WITH "
    + _DUE
    + """SELECT class_id, client_id, started_at, finished_at, extension_days,
       CAST(started_at - INTERVAL 7 DAY AS DATE) AS baseline_from,
       CAST(started_at + INTERVAL 3 DAY AS DATE) AS baseline_until,
       CAST(finished_at + extension_days * INTERVAL 1 DAY AS DATE) AS daily_until,
       finished_at AS document_until
FROM enr_ext"""
)

BASELINE_READINGS = (
    "WITH "
    + _DUE
    + f""", cand AS (
  SELECT e.*, c.key, c.date, c.value, c.source, c.by_measurements, c.created_at, c.updated_at,
         ROW_NUMBER() OVER (PARTITION BY e.class_id, e.client_id, c.key
                            ORDER BY abs(datediff('day', e.started_at, c.date)), c.date, {_ORDER}) AS rn
  FROM enr e JOIN clean c ON c.client_id = e.client_id
  WHERE c.date >= e.started_at - INTERVAL 7 DAY AND c.date < e.started_at + INTERVAL 3 DAY
)
SELECT program_id, class_id, started_at, finished_at, key, client_id,
       CAST(weekofyear(started_at) - 1 AS INTEGER) AS week, 0 AS which_day, date, value, source,
       by_measurements, user_id
FROM cand WHERE rn = 1"""
)

BASELINE_CLASS_WIDE = (
    "WITH "
    + _DUE
    + f""", cand AS (
  SELECT e.*, c.key, c.date, c.value, c.source, c.by_measurements, c.created_at, c.updated_at,
         ROW_NUMBER() OVER (PARTITION BY e.class_id, c.key
                            ORDER BY abs(datediff('day', e.started_at, c.date)), c.date, {_ORDER},
                                     e.client_id DESC) AS rn
  FROM enr e JOIN clean c ON c.client_id = e.client_id
  WHERE c.date >= e.started_at - INTERVAL 7 DAY AND c.date < e.started_at + INTERVAL 3 DAY
)
SELECT program_id, class_id, started_at, finished_at, key, client_id,
       CAST(weekofyear(started_at) - 1 AS INTEGER) AS week, 0 AS which_day, date, value, source,
       by_measurements, user_id
FROM cand WHERE rn = 1"""
)

_DAILY = f""", daily_cand AS (
  SELECT e.*, c.key, c.date, c.value, c.source, c.by_measurements, c.created_at, c.updated_at,
         ROW_NUMBER() OVER (PARTITION BY e.class_id, e.client_id, c.key, c.date ORDER BY {_ORDER}) AS rn
  FROM enr_ext e JOIN clean c ON c.client_id = e.client_id
  WHERE c.date >= e.started_at AND c.date < e.finished_at + e.extension_days * INTERVAL 1 DAY
), daily AS (
  SELECT program_id, class_id, started_at, finished_at, key, client_id,
         CAST(weekofyear(date) AS INTEGER) AS week,
         CAST(datediff('day', started_at, date) + 1 AS INTEGER) AS which_day,
         date, value, source, by_measurements, user_id
  FROM daily_cand WHERE rn = 1
)
"""

DAILY_LATEST_READINGS = "WITH " + _DUE + _DAILY + "SELECT * FROM daily"

COHORT_DAY_ALIGNMENT = (
    "WITH "
    + _DUE
    + """SELECT e.class_id, e.client_id, c.key, c.date, c.value,
       CAST(weekofyear(c.date) AS INTEGER) AS week,
       CAST(datediff('day', e.started_at, c.date) + 1 AS INTEGER) AS which_day
FROM enr_ext e JOIN clean c ON c.client_id = e.client_id
WHERE c.date >= e.started_at - INTERVAL 7 DAY AND c.date < e.finished_at + e.extension_days * INTERVAL 1 DAY"""
)

PROVIDER_SOURCE_CODES = """
SELECT id AS document_id, provider,
  CAST(CASE provider
    WHEN 'fora' THEN 0 WHEN 'omron' THEN 1 WHEN 'InBody' THEN 2 WHEN 'FileUpload' THEN 3
    WHEN 'AbdominalUltrasound' THEN 4 WHEN 'soft_bio' THEN 5 WHEN 'imedtac' THEN 6 WHEN 'TG3D' THEN 7
    WHEN 'app' THEN 8 WHEN 'pro_web' THEN 9 WHEN 'accu' THEN 10 WHEN 'phalanx' THEN 11
    WHEN 'tanita' THEN 12 WHEN 'manual' THEN 13 ELSE -1 END AS INTEGER) AS source
FROM device_documents"""

ORPHAN_DOCUMENTS = (
    "WITH "
    + _DUE
    + """, cand AS (
  SELECT e.class_id, e.client_id, d.id AS document_id, d.date, d.provider
  FROM enr e JOIN device_documents d
    ON d.member_id = e.client_id AND d.date >= e.started_at AND d.date < e.finished_at
  WHERE d.provider <> 'FileUpload'
)
SELECT * FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM body_entries b
                  WHERE b.client_id = c.client_id AND b.date = c.date AND b.measurement_id = c.document_id)"""
)

CLIENT_DAILY_LATEST = (
    "WITH "
    + _DUE
    + f""", r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY client_id, key, date ORDER BY {_ORDER}) AS rn FROM clean
)
SELECT client_id, date, key, value, source, by_measurements FROM r WHERE rn = 1"""
)

SAME_DAY_CORRECTIONS = (
    "WITH "
    + _DUE
    + f""", r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY client_id, key, date ORDER BY {_ORDER}) AS rn_new,
         COUNT(*) OVER (PARTITION BY client_id, key, date) AS n
  FROM clean
)
SELECT client_id, key, date, CAST(MAX(n) AS INTEGER) AS versions,
       CAST(COUNT(DISTINCT value) AS INTEGER) AS distinct_values,
       MAX(CASE WHEN rn_new = 1 THEN value END) AS latest_value,
       MAX(CASE WHEN rn_new = n THEN value END) AS first_value
FROM r GROUP BY client_id, key, date HAVING COUNT(DISTINCT value) >= 2"""
)

ENTRIES_WINDOW_EXTRACT = (
    "WITH "
    + _DUE
    + """SELECT b.* FROM body_entries b
WHERE EXISTS (SELECT 1 FROM enr_ext e
              WHERE e.client_id = b.client_id
                AND b.date >= e.started_at - INTERVAL 7 DAY
                AND b.date < e.finished_at + greatest(e.extension_days, 0) * INTERVAL 1 DAY)"""
)

LATE_READINGS_FOR_RERUN = (
    "WITH "
    + _DUE
    + """SELECT e.class_id, e.finished_at, e.client_id, c.key, c.date, c.created_at
FROM enr_ext e JOIN clean c ON c.client_id = e.client_id
WHERE c.date >= e.started_at AND c.date < e.finished_at + e.extension_days * INTERVAL 1 DAY
  AND c.created_at IS NOT NULL
  AND c.created_at >= CAST(e.finished_at + INTERVAL 1 DAY AS TIMESTAMP)"""
)

DUPLICATE_ENTRIES_REPORT = """
SELECT client_id, date, key, number_value, string_value, source, measurement_id, created_at, updated_at,
       COUNT(*) AS copies
FROM body_entries
GROUP BY ALL HAVING COUNT(*) >= 2"""

DOCUMENT_LINK_MISMATCH = """
SELECT b.client_id, b.date, b.key, b.measurement_id, d.member_id AS document_member_id, d.date AS document_date,
  CASE WHEN d.id IS NULL THEN 'missing'
       WHEN d.member_id IS NULL OR d.member_id <> b.client_id THEN 'other_client'
       WHEN d.date IS NULL OR d.date <> b.date THEN 'other_date' END AS problem
FROM body_entries b LEFT JOIN device_documents d ON d.id = b.measurement_id
WHERE b.measurement_id IS NOT NULL
  AND (d.id IS NULL OR d.member_id IS NULL OR d.member_id <> b.client_id OR d.date IS NULL OR d.date <> b.date)"""

SOURCE_CODE_MISMATCH = (
    "WITH codes AS ("
    + PROVIDER_SOURCE_CODES
    + """)
SELECT b.client_id, b.date, b.key, b.measurement_id, b.source, c.source AS document_source, c.provider
FROM body_entries b JOIN codes c ON c.document_id = b.measurement_id
WHERE COALESCE(b.source, -1) <> c.source"""
)

UNKNOWN_PROVIDERS = (
    "WITH codes AS ("
    + PROVIDER_SOURCE_CODES
    + """)
SELECT d.provider, COUNT(*) AS documents, COUNT(DISTINCT d.member_id) AS members,
       MIN(d.date) AS first_date, MAX(d.date) AS last_date
FROM device_documents d JOIN codes c ON c.document_id = d.id
WHERE c.source = -1
GROUP BY d.provider"""
)

ORPHAN_RATE_BY_PROVIDER = (
    "WITH codes AS ("
    + PROVIDER_SOURCE_CODES
    + """), flagged AS (
  SELECT c.source, CAST(date_trunc('month', d.date) AS DATE) AS month,
         EXISTS (SELECT 1 FROM body_entries b
                 WHERE b.client_id = d.member_id AND b.date = d.date AND b.measurement_id = d.id) AS linked
  FROM device_documents d JOIN codes c ON c.document_id = d.id
  WHERE d.member_id IS NOT NULL AND d.date IS NOT NULL
)
SELECT source, month, COUNT(*) AS documents, COUNT(*) FILTER (WHERE NOT linked) AS orphans,
       CAST(COUNT(*) FILTER (WHERE NOT linked) AS DOUBLE) / COUNT(*) AS orphan_share
FROM flagged GROUP BY source, month"""
)

METRIC_KEY_INVENTORY = """
SELECT key, COUNT(*) AS rows, COUNT(number_value) AS numeric_rows,
       COUNT(*) FILTER (WHERE number_value IS NULL AND string_value IS NOT NULL) AS text_rows,
       COUNT(*) FILTER (WHERE number_value IS NULL AND string_value IS NULL) AS empty_rows,
       COUNT(DISTINCT client_id) AS clients,
       ends_with(key, 'min') OR ends_with(key, 'max') AS excluded,
       CAST(length(key) AS INTEGER) AS key_length,
       MIN(date) AS first_date, MAX(date) AS last_date
FROM body_entries GROUP BY key"""

KEY_VARIANTS = r"""
WITH k AS (
  SELECT key, COUNT(*) AS rows, lower(regexp_replace(key, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS normal_key
  FROM body_entries GROUP BY key
)
SELECT normal_key, key, rows FROM k
WHERE normal_key IN (SELECT normal_key FROM k GROUP BY normal_key HAVING COUNT(*) > 1)"""

OVERLAPPING_ENROLMENTS = """
WITH regs AS (
  SELECT DISTINCT o.client_id, c.id AS class_id, c.started_at, c.finished_at
  FROM class_orders o JOIN cohort_classes c ON c.id = o.group_class_id
  WHERE o.aasm_state = 'registered' AND c.started_at IS NOT NULL AND c.finished_at IS NOT NULL
    AND c.started_at < c.finished_at
)
SELECT a.client_id, a.class_id AS class_a, b.class_id AS class_b,
       CAST(datediff('day', greatest(a.started_at, b.started_at), least(a.finished_at, b.finished_at)) AS INTEGER)
         AS overlap_days
FROM regs a JOIN regs b ON a.client_id = b.client_id AND a.class_id < b.class_id
WHERE least(a.finished_at, b.finished_at) > greatest(a.started_at, b.started_at)"""

LEAVE_ANOMALIES = """
WITH l AS (
  SELECT *, COUNT(*) OVER (PARTITION BY group_class_id, client_id, start_date, finish_date) AS copies
  FROM service_leaves
)
SELECT * FROM (
  SELECT l.group_class_id, l.client_id, l.start_date, l.finish_date,
    CASE
      WHEN l.start_date IS NULL THEN 'no_start'
      WHEN l.finish_date IS NULL THEN 'open'
      WHEN l.finish_date < l.start_date THEN 'negative'
      WHEN l.copies > 1 THEN 'duplicate'
      WHEN l.finish_date > l.start_date AND EXISTS (
        SELECT 1 FROM service_leaves o
        WHERE o.group_class_id = l.group_class_id AND o.client_id = l.client_id
          AND o.finish_date > o.start_date
          AND o.start_date < l.finish_date AND l.start_date < o.finish_date
          AND NOT (o.start_date = l.start_date AND o.finish_date = l.finish_date)) THEN 'overlap'
      WHEN NOT EXISTS (SELECT 1 FROM class_orders r
                       WHERE r.group_class_id = l.group_class_id AND r.client_id = l.client_id
                         AND r.aasm_state = 'registered') THEN 'no_registered_order'
      WHEN NOT EXISTS (SELECT 1 FROM cohort_classes c WHERE c.id = l.group_class_id) THEN 'outside_class'
      WHEN EXISTS (SELECT 1 FROM cohort_classes c WHERE c.id = l.group_class_id
                   AND (l.start_date < c.started_at OR NOT (l.start_date < c.finished_at))) THEN 'outside_class'
    END AS issue
  FROM l
) WHERE issue IS NOT NULL"""

CLASS_DATE_ANOMALIES = """
WITH snap AS (SELECT MAX(date) + INTERVAL 1 DAY AS as_of FROM body_entries)
SELECT * FROM (
  SELECT id AS class_id, aasm_state, kind, started_at, finished_at,
    CASE
      WHEN started_at IS NULL THEN 'no_start'
      WHEN finished_at IS NULL THEN 'no_end'
      WHEN finished_at <= started_at THEN 'inverted'
      WHEN aasm_state = 'finished' AND finished_at > (SELECT CAST(as_of AS DATE) FROM snap) THEN 'finished_in_future'
      WHEN program_id IS NULL OR user_id IS NULL OR kind IS NULL THEN 'missing_attribute'
    END AS issue
  FROM cohort_classes
) WHERE issue IS NOT NULL"""

CLASS_WEEK_RETENTION = (
    "WITH "
    + _DUE
    + _DAILY
    + """, weeks AS (
  SELECT class_id, CAST(unnest(range(1, CAST(ceil(datediff('day', started_at, finished_at) / 7.0) AS BIGINT) + 1))
         AS INTEGER) AS class_week
  FROM due WHERE started_at < finished_at
)
SELECT w.class_id, w.class_week,
  CAST((SELECT COUNT(*) FROM enr e WHERE e.class_id = w.class_id) AS INTEGER) AS enrolled,
  CAST((SELECT COUNT(DISTINCT client_id) FROM daily d
        WHERE d.class_id = w.class_id AND CAST(ceil(d.which_day / 7.0) AS INTEGER) = w.class_week) AS INTEGER)
    AS active
FROM weeks w"""
)

_NUMBER = r"'[+-]?[0-9]+(\.[0-9]+)?'"

PROGRAMME_PROGRESS_CURVE = (
    "WITH base AS ("
    + BASELINE_READINGS
    + "), days AS ("
    + DAILY_LATEST_READINGS
    + f"""), weekly AS (
  SELECT *, CAST(ceil(which_day / 7.0) AS INTEGER) AS class_week FROM days
  WHERE regexp_full_match(value, {_NUMBER}) AND length(value) <= 32
  QUALIFY ROW_NUMBER() OVER (PARTITION BY class_id, client_id, key, class_week ORDER BY date DESC) = 1
)
SELECT w.program_id, w.key, w.class_week, count(*) AS enrolments,
       CAST(sum(CAST(w.value AS DECIMAL(30,6)) - CAST(b.value AS DECIMAL(30,6))) AS DOUBLE) / count(*) AS mean_change
FROM weekly w JOIN base b USING (class_id, client_id, key)
WHERE regexp_full_match(b.value, {_NUMBER}) AND length(b.value) <= 32
GROUP BY ALL"""
)

RESULTS_AFTER_CLASS = (
    "WITH days AS ("
    + DAILY_LATEST_READINGS
    + "), spans AS ("
    + ENROLMENT_WINDOWS
    + "), latest AS ("
    + CLIENT_DAILY_LATEST
    + f"""), final AS (
  SELECT d.class_id, d.client_id, d.key, d.date AS final_date, d.value AS final_value, s.daily_until
  FROM days d JOIN spans s USING (class_id, client_id)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY d.class_id, d.client_id, d.key ORDER BY d.date DESC) = 1
), follow AS (
  SELECT f.class_id, f.client_id, f.key, l.date AS follow_date, l.value AS follow_value
  FROM final f JOIN latest l ON l.client_id = f.client_id AND l.key = f.key AND l.date >= f.daily_until
   AND abs(datediff('day', f.daily_until, l.date) - 90) <= 14
  QUALIFY ROW_NUMBER() OVER (PARTITION BY f.class_id, f.client_id, f.key
                             ORDER BY abs(datediff('day', f.daily_until, l.date) - 90), l.date) = 1
)
SELECT class_id, client_id, key, final_date, final_value, follow_date, follow_value,
       CASE WHEN regexp_full_match(final_value, {_NUMBER}) AND regexp_full_match(follow_value, {_NUMBER})
            THEN CAST(CAST(follow_value AS DECIMAL(30,6)) - CAST(final_value AS DECIMAL(30,6)) AS DECIMAL(18,6)) END AS change
FROM final LEFT JOIN follow USING (class_id, client_id, key)"""
)

IMPLAUSIBLE_READINGS = """
WITH numbers AS (
  SELECT client_id, date, key, number_value FROM body_entries
  WHERE number_value IS NOT NULL AND NOT ends_with(key, 'min') AND NOT ends_with(key, 'max')
), usual AS (
  SELECT client_id, key, quantile_disc(number_value, 0.5) AS typical FROM numbers GROUP BY ALL
)
SELECT client_id, date, key, number_value, typical, CASE WHEN number_value < 0 THEN 'negative' ELSE 'far_off' END AS issue
FROM numbers JOIN usual USING (client_id, key)
WHERE number_value < 0 OR typical > 0 AND (number_value > 2 * typical OR number_value * 2 < typical)"""

DEVICE_AGREEMENT = """
WITH shown AS (
  SELECT client_id, key, date, source, AVG(DISTINCT CAST(number_value AS DOUBLE)) AS value FROM body_entries
  WHERE number_value IS NOT NULL AND source IS NOT NULL AND NOT ends_with(key, 'min') AND NOT ends_with(key, 'max')
  GROUP BY ALL
), per_client AS (
  SELECT a.key, a.source AS source_a, b.source AS source_b, client_id, COUNT(*) AS days, AVG(a.value) AS a, AVG(b.value) AS b
  FROM shown a JOIN shown b USING (client_id, key, date) WHERE a.source < b.source
  GROUP BY ALL
)
SELECT key, source_a, source_b, COUNT(*) AS clients, CAST(SUM(days) AS BIGINT) AS client_days, AVG(a) AS mean_a, AVG(b) AS mean_b
FROM per_client GROUP BY ALL"""

DAILY_METRIC_SERIES = (
    "WITH "
    + _DUE
    + _DAILY
    + """, firsts AS (
  SELECT class_id, client_id, d.key, e.started_at, MIN(d.date) AS first_date, e.finished_at + e.extension_days AS daily_until
  FROM daily d JOIN enr_ext e USING (class_id, client_id) GROUP BY ALL
), calendar AS (
  SELECT class_id, client_id, key, started_at,
         CAST(UNNEST(generate_series(first_date, daily_until - 1, INTERVAL 1 DAY)) AS DATE) AS date
  FROM firsts
)
SELECT c.class_id, c.client_id, c.key, c.date, CAST(c.date - c.started_at + 1 AS INTEGER) AS which_day, d.value, d.date AS measured_on
FROM calendar c ASOF JOIN daily d
  ON c.class_id = d.class_id AND c.client_id = d.client_id AND c.key = d.key AND c.date >= d.date"""
)

STREAM_SILENCE_ALERTS = (
    "WITH "
    + _DUE
    + """, enrolled AS (
  SELECT DISTINCT c.id AS class_id, o.client_id, c.started_at, c.finished_at
  FROM cohort_classes c JOIN class_orders o ON o.group_class_id = c.id
  WHERE c.kind IN (0, 2) AND c.aasm_state IN ('ongoing', 'finished') AND o.aasm_state = 'registered'
    AND c.started_at < c.finished_at
), calendar AS (
  SELECT class_id, client_id, started_at,
         CAST(UNNEST(generate_series(started_at, least(finished_at - 1, (SELECT MAX(date) FROM body_entries)), INTERVAL 1 DAY)) AS DATE) AS date
  FROM enrolled
), silent AS (
  SELECT *, date - CAST(ROW_NUMBER() OVER (PARTITION BY class_id, client_id ORDER BY date) AS INTEGER) AS stretch
  FROM calendar ANTI JOIN clean USING (client_id, date)
)
SELECT class_id, client_id, MIN(date) AS silent_from, MAX(date) AS silent_to, CAST(COUNT(*) AS INTEGER) AS silent_days
FROM silent GROUP BY class_id, client_id, stretch HAVING COUNT(*) >= 7"""
)

ORACLES = {
    "stream_silence_alerts": STREAM_SILENCE_ALERTS,
    "device_agreement": DEVICE_AGREEMENT,
    "daily_metric_series": DAILY_METRIC_SERIES,
    "programme_progress_curve": PROGRAMME_PROGRESS_CURVE,
    "results_after_class": RESULTS_AFTER_CLASS,
    "implausible_readings": IMPLAUSIBLE_READINGS,
    "finished_cohorts": FINISHED_COHORTS,
    "class_enrolments": CLASS_ENROLMENTS,
    "clean_readings": CLEAN_READINGS,
    "leave_extension": LEAVE_EXTENSION,
    "enrolment_windows": ENROLMENT_WINDOWS,
    "baseline_readings": BASELINE_READINGS,
    "baseline_class_wide": BASELINE_CLASS_WIDE,
    "daily_latest_readings": DAILY_LATEST_READINGS,
    "cohort_day_alignment": COHORT_DAY_ALIGNMENT,
    "provider_source_codes": PROVIDER_SOURCE_CODES,
    "orphan_documents": ORPHAN_DOCUMENTS,
    "client_daily_latest": CLIENT_DAILY_LATEST,
    "same_day_corrections": SAME_DAY_CORRECTIONS,
    "entries_window_extract": ENTRIES_WINDOW_EXTRACT,
    "late_readings_for_rerun": LATE_READINGS_FOR_RERUN,
    "duplicate_entries_report": DUPLICATE_ENTRIES_REPORT,
    "document_link_mismatch": DOCUMENT_LINK_MISMATCH,
    "source_code_mismatch": SOURCE_CODE_MISMATCH,
    "unknown_providers": UNKNOWN_PROVIDERS,
    "orphan_rate_by_provider": ORPHAN_RATE_BY_PROVIDER,
    "metric_key_inventory": METRIC_KEY_INVENTORY,
    "key_variants": KEY_VARIANTS,
    "overlapping_enrolments": OVERLAPPING_ENROLMENTS,
    "leave_anomalies": LEAVE_ANOMALIES,
    "class_date_anomalies": CLASS_DATE_ANOMALIES,
    "class_week_retention": CLASS_WEEK_RETENTION,
}
