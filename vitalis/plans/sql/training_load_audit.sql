-- Training-load audit: findings per person and check, and whether the person passed (no errors).
WITH RECURSIVE w AS (
    SELECT * FROM activity_docs QUALIFY row_number() OVER (PARTITION BY activityId ORDER BY landed_at DESC) = 1
), r AS (
    SELECT subject_id, CAST(try_strptime(startTimeLocal, '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
           coalesce(activityType.typeKey, 'unknown') AS type, coalesce(activityTrainingLoad, 0) AS training_load,
           coalesce(duration, 0) AS duration, coalesce(aerobicTrainingEffect, 0) AS aerobic_te,
           coalesce(anaerobicTrainingEffect, 0) AS anaerobic_te, coalesce(averageHR, 0) AS avg_hr
    FROM w
), d AS (
    SELECT subject_id, date, list(type) AS types, sum(training_load) AS training_load, sum(duration) AS duration,
           sum(aerobic_te) AS aerobic_te, sum(anaerobic_te) AS anaerobic_te, avg(avg_hr) AS avg_hr
    FROM r WHERE date >= DATE '2024-03-16' AND date <= DATE '2025-03-01' GROUP BY ALL
), c AS (
    SELECT subject_id, CAST(unnest(generate_series(min(date), DATE '2025-03-01', INTERVAL 1 DAY)) AS DATE) AS date
    FROM d GROUP BY subject_id
), f AS (
    SELECT c.subject_id, c.date, coalesce(d.types, []) AS types, coalesce(d.training_load, 0) AS training_load,
           coalesce(d.duration, 0) AS duration, coalesce(d.aerobic_te, 0) AS aerobic_te,
           coalesce(d.anaerobic_te, 0) AS anaerobic_te, coalesce(d.avg_hr, 0) AS avg_hr
    FROM c LEFT JOIN d USING (subject_id, date)
), k AS (
    SELECT *,
           CASE WHEN list_has_any(types, ['running', 'trail_running']) THEN 'running'
                WHEN list_contains(types, 'strength_training') THEN 'strength' ELSE 'other' END AS category,
           CASE WHEN len(list_filter(types, lambda t: contains(t, 'trail_running'))) > 0 THEN 1 ELSE 0 END AS is_trail
    FROM f
), s AS (
    SELECT subject_id, date,
           round_even(greatest(CASE WHEN duration = 0 THEN 0.0
                WHEN category = 'running' THEN -15.4521 + 0.7234 * training_load + 0.0012 * duration + -18.3421 * aerobic_te + 0.2145 * avg_hr + 5.8932 * is_trail
                WHEN category = 'strength' THEN 12.8932 + 0.4567 * training_load + 0.0008 * duration + -12.4532 * aerobic_te + 8.3421 * anaerobic_te
                ELSE 8.2341 + 0.8605 * training_load + 0.0007 * duration + -24.0555 * aerobic_te END, 0.0) * 10, 0) / 10 AS TSS,
           row_number() OVER (PARTITION BY subject_id ORDER BY date) AS n
    FROM k
), rec AS (
    SELECT subject_id, n, date, TSS, TSS AS ctl, TSS AS atl FROM s WHERE n = 1
    UNION ALL
    SELECT s.subject_id, s.n, s.date, s.TSS, rec.ctl * 0.9764716866522433 + s.TSS * 0.023528313347756735, rec.atl * 0.8668778997501816 + s.TSS * 0.1331221002498184
    FROM rec JOIN s ON s.subject_id = rec.subject_id AND s.n = rec.n + 1
), load AS (
    SELECT subject_id, date, TSS, round_even(ctl * 10, 0) / 10 AS CTL, round_even(atl * 10, 0) / 10 AS ATL,
           round_even((ctl - atl) * 10, 0) / 10 AS TSB
    FROM rec
), audit_jumps AS (
    SELECT *, coalesce(abs(TSB - lag(TSB) OVER (PARTITION BY subject_id ORDER BY date)) > 30, false) AS jump FROM load
), audit_counts AS (
    SELECT subject_id, count(*) FILTER (WHERE TSS < 0) AS negative_tss, count(*) FILTER (WHERE CTL < 0) AS negative_ctl, count(*) FILTER (WHERE ATL < 0) AS negative_atl, count(*) FILTER (WHERE TSS > 400) AS high_tss, count(*) FILTER (WHERE CTL > 150) AS high_ctl, count(*) FILTER (WHERE ATL > 200) AS high_atl, count(*) FILTER (WHERE jump) AS tsb_jump,
           CAST(date_diff('day', min(date), max(date)) + 1 - count(DISTINCT date) AS BIGINT) AS missing_date
    FROM audit_jumps GROUP BY subject_id
), audit_rows AS (
    SELECT subject_id, 'negative_tss' AS "check", 'error' AS severity, negative_tss AS n FROM audit_counts
    UNION ALL SELECT subject_id, 'negative_ctl' AS "check", 'error' AS severity, negative_ctl AS n FROM audit_counts
    UNION ALL SELECT subject_id, 'negative_atl' AS "check", 'error' AS severity, negative_atl AS n FROM audit_counts
    UNION ALL SELECT subject_id, 'high_tss' AS "check", 'warning' AS severity, high_tss AS n FROM audit_counts
    UNION ALL SELECT subject_id, 'high_ctl' AS "check", 'warning' AS severity, high_ctl AS n FROM audit_counts
    UNION ALL SELECT subject_id, 'high_atl' AS "check", 'warning' AS severity, high_atl AS n FROM audit_counts
    UNION ALL SELECT subject_id, 'tsb_jump' AS "check", 'warning' AS severity, tsb_jump AS n FROM audit_counts
    UNION ALL SELECT subject_id, 'missing_date', 'warning', missing_date FROM audit_counts
)
SELECT r.subject_id, r."check", r.severity, CAST(r.n AS BIGINT) AS n,
       (c.negative_tss + c.negative_ctl + c.negative_atl) = 0 AS passed
FROM audit_rows r JOIN audit_counts c USING (subject_id) WHERE r.n > 0
