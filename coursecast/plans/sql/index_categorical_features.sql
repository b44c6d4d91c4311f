-- Features with at most two distinct values, each value with its category index
-- (ascending order, except that 0.0 always takes index 0).
WITH d AS (SELECT DISTINCT feature, position, x AS value FROM v_long),
cat AS (SELECT feature FROM d GROUP BY feature HAVING count(*) <= 2)
SELECT feature, CAST(position AS INTEGER) AS position, value,
       CAST(CASE WHEN value = 0 THEN 0
                 ELSE row_number() OVER (PARTITION BY feature ORDER BY (value = 0) DESC, value) - 1
            END AS DOUBLE) AS category_index
FROM d WHERE feature IN (SELECT feature FROM cat)
