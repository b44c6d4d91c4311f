-- Label dictionary: classes as text, indexed by falling frequency, ties by text.
WITH c AS (SELECT label, CAST(label AS VARCHAR) AS label_text, count(*) AS n FROM v GROUP BY label)
SELECT label, label_text,
       CAST(row_number() OVER (ORDER BY n DESC, label_text) - 1 AS DOUBLE) AS indexed_label, n
FROM c
