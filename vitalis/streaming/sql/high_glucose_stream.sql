-- Every reading above 140 mg/dL, once per export line.
WITH parsed AS (
    SELECT subject_id, seq,
           CASE WHEN regexp_matches(device_timestamp, '^\d{2}-\d{2}-\d{4} \d{2}:\d{2}$')
                THEN try_strptime(device_timestamp, '%d-%m-%Y %H:%M')
                WHEN regexp_matches(device_timestamp, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$')
                THEN try_strptime(device_timestamp, '%d/%m/%Y %H:%M') END AS datetime,
           coalesce(historic_glucose, scan_glucose) AS glucose
    FROM glucose_export
)
SELECT seq, subject_id, datetime, glucose FROM parsed
WHERE datetime IS NOT NULL AND glucose > 140 AND datetime >= TIMESTAMP '2024-03-23 00:00:00'
