-- Daily weight and body fat from the latest pull holding each date (last element within it).
WITH w AS (
    SELECT subject_id, pull_id, fetched_at, i, body_weight[i] AS pt
    FROM body_pulls, LATERAL (SELECT unnest(generate_series(1, len(body_weight))) AS i)
), f AS (
    SELECT subject_id, pull_id, fetched_at, i, body_fat[i] AS pt
    FROM body_pulls, LATERAL (SELECT unnest(generate_series(1, len(body_fat))) AS i)
), wd AS (
    SELECT subject_id, CASE WHEN regexp_matches(pt.dateTime, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(pt.dateTime AS DATE) END AS date,
           pt.value AS value, fetched_at, pull_id, i FROM w
), fd AS (
    SELECT subject_id, CASE WHEN regexp_matches(pt.dateTime, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(pt.dateTime AS DATE) END AS date,
           pt.value AS value, fetched_at, pull_id, i FROM f
), wl AS (
    SELECT subject_id, date, value FROM wd WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject_id, date ORDER BY fetched_at DESC, pull_id DESC, i DESC) = 1
), fl AS (
    SELECT subject_id, date, value FROM fd WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject_id, date ORDER BY fetched_at DESC, pull_id DESC, i DESC) = 1
)
SELECT wl.subject_id, wl.date,
       CASE WHEN isnan(try_cast(wl.value AS DOUBLE)) THEN NULL ELSE try_cast(wl.value AS DOUBLE) END AS weight,
       CASE WHEN isnan(try_cast(fl.value AS DOUBLE)) THEN NULL ELSE try_cast(fl.value AS DOUBLE) END AS body_fat
FROM wl LEFT JOIN fl USING (subject_id, date)
