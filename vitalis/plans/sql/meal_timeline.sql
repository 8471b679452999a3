-- Readings and meals on one time line, joined on exact person and time.
WITH parsed AS (
    SELECT subject_id, seq,
           CASE WHEN regexp_matches(device_timestamp, '^\d{2}-\d{2}-\d{4} \d{2}:\d{2}$')
                THEN try_strptime(device_timestamp, '%d-%m-%Y %H:%M')
                WHEN regexp_matches(device_timestamp, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$')
                THEN try_strptime(device_timestamp, '%d/%m/%Y %H:%M') END AS datetime,
           coalesce(historic_glucose, scan_glucose) AS glucose
    FROM glucose_export
), r AS (
    SELECT subject_id, seq, CAST(datetime AS DATE) AS date, datetime, glucose FROM parsed
    WHERE datetime IS NOT NULL AND glucose IS NOT NULL AND datetime >= TIMESTAMP '2024-03-23 00:00:00'
), m AS (
    SELECT subject_id, carbs, sugar, fiber, fat, protein,
           CASE WHEN regexp_matches(time, '^\d{2}:\d{2}:\d{2}$') THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_matches(time, '^\d{2}:\d{2}$') THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M') END AS meal_time
    FROM timed_meals
), mm AS (SELECT * FROM m WHERE meal_time >= TIMESTAMP '2024-03-23 00:00:00')
SELECT coalesce(r.subject_id, mm.subject_id) AS subject_id, coalesce(r.datetime, mm.meal_time) AS datetime, r.glucose,
       mm.carbs, mm.sugar, mm.fiber, mm.fat, mm.protein
FROM r FULL OUTER JOIN mm ON r.subject_id = mm.subject_id AND r.datetime = mm.meal_time
