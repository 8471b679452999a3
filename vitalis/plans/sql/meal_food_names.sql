-- Cleaned display food names per diary day and meal, in entry order.
WITH latest AS (
    SELECT * FROM diary_days QUALIFY row_number() OVER (PARTITION BY subject_id, date ORDER BY landed_at DESC) = 1
), m AS (
    SELECT subject_id, date, mi - 1 AS meal_index, meals[mi] AS meal
    FROM latest, LATERAL (SELECT unnest(generate_series(1, len(meals))) AS mi)
), c AS (
    SELECT subject_id, date, meal_index, meal.name AS meal_name,
           list_transform(meal.entries, lambda e:
               regexp_replace(
                   CASE WHEN contains(split_part(e.name, ',', 1), ' - ') THEN split_part(split_part(e.name, ',', 1), ' - ', 2)
                        ELSE split_part(e.name, ',', 1) END,
                   '[^A-Za-zñÑáéíóúÁÉÍÓÚ\s\p{Zs}]', '', 'g')) AS kept
    FROM m WHERE len(meal.entries) > 0
)
SELECT subject_id, date, CAST(meal_index AS INT) AS meal_index, meal_name AS meal,
       list_transform(kept, lambda k: upper(left(k, 1)) || lower(substr(k, 2))) AS foods
FROM c
