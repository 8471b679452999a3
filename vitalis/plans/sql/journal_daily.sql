-- Device journal days plus form days after each person's last device day.
WITH hdr AS (
    SELECT subject_id, cells AS header FROM form_rows WHERE sheet_row = 0
), d AS (
    SELECT f.subject_id, f.sheet_row, f.cells, h.header FROM form_rows f JOIN hdr h USING (subject_id) WHERE f.sheet_row > 0
), c AS (
    SELECT subject_id, sheet_row,
           CASE WHEN list_position(header, 'Timestamp') > 0 THEN coalesce(cells[list_position(header, 'Timestamp')], '') END AS ts_cell,
           CASE WHEN list_position(header, 'Day logging (if empty, yesterday)') > 0 THEN coalesce(cells[list_position(header, 'Day logging (if empty, yesterday)')], '') END AS day_cell,
           CASE WHEN list_position(header, 'Avoid processed foods?') > 0 THEN coalesce(cells[list_position(header, 'Avoid processed foods?')], '') END AS avoid_processed_foods,
           CASE WHEN list_position(header, 'Eat close to bedtime?') > 0 THEN coalesce(cells[list_position(header, 'Eat close to bedtime?')], '') END AS bed_full,
           CASE WHEN list_position(header, 'Feeling sick or ill?') > 0 THEN coalesce(cells[list_position(header, 'Feeling sick or ill?')], '') END AS sick_or_ill,
           CASE WHEN list_position(header, 'Consume alcohol?') > 0 THEN coalesce(cells[list_position(header, 'Consume alcohol?')], '') END AS alcohol,
           CASE WHEN list_position(header, 'Read non-screen in bed?') > 0 THEN coalesce(cells[list_position(header, 'Read non-screen in bed?')], '') END AS read_bed,
           CASE WHEN list_position(header, 'Stretch?') > 0 THEN coalesce(cells[list_position(header, 'Stretch?')], '') END AS stretch,
           CASE WHEN list_position(header, 'Screen in bed?') > 0 THEN coalesce(cells[list_position(header, 'Screen in bed?')], '') END AS screen_bed
    FROM d
), p AS (
    SELECT *,
           CASE WHEN regexp_matches(ts_cell, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}$') THEN try_strptime(ts_cell, '%m/%d/%Y %H:%M:%S') END AS submitted,
           CASE WHEN regexp_matches(day_cell, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(day_cell AS DATE) END AS stated
    FROM c
), form AS (
    SELECT subject_id, coalesce(stated, CAST(submitted AS DATE) - 1) AS date, submitted,
           avoid_processed_foods, bed_full, sick_or_ill, alcohol, read_bed, stretch, screen_bed
    FROM p WHERE coalesce(stated, CAST(submitted AS DATE) - 1) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject_id, coalesce(stated, CAST(submitted AS DATE) - 1) ORDER BY submitted DESC NULLS LAST, sheet_row DESC) = 1
), a AS (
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
, dev AS (SELECT subject_id, date,
       nullif(string_agg(CASE WHEN col = 'avoid_processed_foods' THEN answer END, '' ORDER BY seq), '') AS avoid_processed_foods,
       nullif(string_agg(CASE WHEN col = 'bed_full' THEN answer END, '' ORDER BY seq), '') AS bed_full,
       nullif(string_agg(CASE WHEN col = 'sick_or_ill' THEN answer END, '' ORDER BY seq), '') AS sick_or_ill,
       nullif(string_agg(CASE WHEN col = 'injury' THEN answer END, '' ORDER BY seq), '') AS injury,
       nullif(string_agg(CASE WHEN col = 'alcohol' THEN answer END, '' ORDER BY seq), '') AS alcohol,
       nullif(string_agg(CASE WHEN col = 'read_bed' THEN answer END, '' ORDER BY seq), '') AS read_bed,
       nullif(string_agg(CASE WHEN col = 'stretch' THEN answer END, '' ORDER BY seq), '') AS stretch,
       nullif(string_agg(CASE WHEN col = 'screen_bed' THEN answer END, '' ORDER BY seq), '') AS screen_bed
FROM t GROUP BY subject_id, date)
, last AS (SELECT subject_id, max(date) AS last_date FROM dev GROUP BY subject_id)
SELECT * FROM dev
UNION ALL
SELECT f.subject_id, f.date, f.avoid_processed_foods, f.bed_full, f.sick_or_ill, NULL AS injury, f.alcohol, f.read_bed, f.stretch, f.screen_bed
FROM form f LEFT JOIN last l USING (subject_id)
WHERE l.last_date IS NULL OR f.date > l.last_date
