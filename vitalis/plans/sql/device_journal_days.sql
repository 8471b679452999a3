-- Device journal widened per person and journal day; repeated answers concatenate in seq order.
WITH a AS (
    SELECT subject_id, seq,
           CAST(try_strptime(cycle_start, '%Y-%m-%d %H:%M:%S') - INTERVAL 12 HOUR AS DATE) AS date,
           CASE question_text
                WHEN 'Avoid consuming processed foods?' THEN 'avoid_processed_foods'
                WHEN 'Eat any food close to bedtime?' THEN 'bed_full'
                WHEN 'Feeling sick or ill?' THEN 'sick_or_ill'
                WHEN 'Have an injury or wound' THEN 'injury'
                WHEN 'Have any alcoholic drinks?' THEN 'alcohol'
                WHEN 'Read (non-screened device) while in bed?' THEN 'read_bed'
                WHEN 'Spend time stretching?' THEN 'stretch'
                WHEN 'Viewed a screen device in bed?' THEN 'screen_bed' END AS col,
           CASE WHEN answered_yes THEN 'Yes' WHEN NOT answered_yes THEN 'No' END AS answer
    FROM journal_answers
), t AS (SELECT * FROM a WHERE col IS NOT NULL AND answer IS NOT NULL AND date IS NOT NULL)
SELECT subject_id, date,
       nullif(string_agg(CASE WHEN col = 'avoid_processed_foods' THEN answer END, '' ORDER BY seq), '') AS avoid_processed_foods,
       nullif(string_agg(CASE WHEN col = 'bed_full' THEN answer END, '' ORDER BY seq), '') AS bed_full,
       nullif(string_agg(CASE WHEN col = 'sick_or_ill' THEN answer END, '' ORDER BY seq), '') AS sick_or_ill,
       nullif(string_agg(CASE WHEN col = 'injury' THEN answer END, '' ORDER BY seq), '') AS injury,
       nullif(string_agg(CASE WHEN col = 'alcohol' THEN answer END, '' ORDER BY seq), '') AS alcohol,
       nullif(string_agg(CASE WHEN col = 'read_bed' THEN answer END, '' ORDER BY seq), '') AS read_bed,
       nullif(string_agg(CASE WHEN col = 'stretch' THEN answer END, '' ORDER BY seq), '') AS stretch,
       nullif(string_agg(CASE WHEN col = 'screen_bed' THEN answer END, '' ORDER BY seq), '') AS screen_bed
FROM t GROUP BY subject_id, date
