-- Each meal with its nearest reading (brute force over the person's readings) and that reading's two-hour peak.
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
), p AS (
    SELECT *, max(glucose) OVER (PARTITION BY subject_id ORDER BY datetime RANGE BETWEEN CURRENT ROW AND INTERVAL 2 HOURS FOLLOWING) AS peak_2h FROM r
), m AS (
    SELECT subject_id, carbs, sugar, fiber, fat, protein,
           CASE WHEN regexp_matches(time, '^\d{2}:\d{2}:\d{2}$') THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_matches(time, '^\d{2}:\d{2}$') THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M') END AS meal_time
    FROM timed_meals
), mm AS (SELECT *, row_number() OVER () AS meal_id FROM m WHERE meal_time >= TIMESTAMP '2024-03-23 00:00:00'),
cand AS (
    SELECT mm.*, p.datetime AS reading_time, p.glucose, p.peak_2h, p.seq,
           abs(epoch_us(p.datetime) - epoch_us(mm.meal_time)) AS dist
    FROM mm LEFT JOIN p ON p.subject_id = mm.subject_id
), best AS (
    SELECT * FROM cand
    QUALIFY row_number() OVER (PARTITION BY meal_id ORDER BY dist NULLS LAST, reading_time,
                               CASE WHEN reading_time <= meal_time THEN -seq ELSE seq END) = 1
)
SELECT subject_id, meal_time, carbs, sugar, fiber, fat, protein, reading_time, glucose, peak_2h FROM best
