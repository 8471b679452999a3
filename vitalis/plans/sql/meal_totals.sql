-- Rounded nutrient totals per diary day and meal type (names matched ignoring case).
WITH latest AS (
    SELECT * FROM diary_days QUALIFY row_number() OVER (PARTITION BY subject_id, date ORDER BY landed_at DESC) = 1
), types AS (
    SELECT subject_id, date, meals, unnest(['breakfast', 'lunch', 'dinner', 'snacks']) AS meal FROM latest
), e AS (
    SELECT subject_id, date, meal,
           flatten(list_transform(list_filter(coalesce(meals, []), lambda m: lower(m.name) = meal), lambda m: coalesce(m.entries, []))) AS es
    FROM types
)
SELECT subject_id, date, meal,
       round_even(coalesce(list_sum(list_transform(es, lambda x: coalesce(x.nutrition_information.calories, 0.0))), 0.0), 0) AS cals,
       round_even(coalesce(list_sum(list_transform(es, lambda x: coalesce(x.nutrition_information.carbohydrates, 0.0))), 0.0), 0) AS carbs,
       round_even(coalesce(list_sum(list_transform(es, lambda x: coalesce(x.nutrition_information.fat, 0.0))), 0.0), 0) AS fat,
       round_even(coalesce(list_sum(list_transform(es, lambda x: coalesce(x.nutrition_information.protein, 0.0))), 0.0), 0) AS prot,
       round_even(coalesce(list_sum(list_transform(es, lambda x: coalesce(x.nutrition_information.sugar, 0.0))), 0.0), 0) AS sugar
FROM e
