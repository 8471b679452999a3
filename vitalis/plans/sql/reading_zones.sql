-- Zone of every reading: red above 140, green below 100, else yellow.
WITH parsed AS (
    SELECT subject_id, seq,
           CASE WHEN regexp_matches(device_timestamp, '^\d{2}-\d{2}-\d{4} \d{2}:\d{2}$')
                THEN try_strptime(device_timestamp, '%d-%m-%Y %H:%M')
                WHEN regexp_matches(device_timestamp, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$')
                THEN try_strptime(device_timestamp, '%d/%m/%Y %H:%M') END AS datetime,
           coalesce(historic_glucose, scan_glucose) AS glucose
    FROM glucose_export
)
SELECT seq, subject_id, datetime, glucose,
       CASE WHEN glucose > 140 THEN 'red' WHEN glucose < 100 THEN 'green' ELSE 'yellow' END AS zone
FROM parsed
WHERE datetime IS NOT NULL AND glucose IS NOT NULL AND datetime >= TIMESTAMP '2024-03-23 00:00:00'
