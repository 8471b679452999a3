-- Ragged habit-form rows as dated answers; the latest submission per day wins.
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
)
SELECT * FROM form
