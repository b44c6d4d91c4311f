-- 70/30 split by md5 hash of '42:<id>': bucket = first 8 hex digits mod 100.
SELECT enrollment_id, label,
       CAST(CAST(concat('0x', substr(md5(concat('42:', enrollment_id)), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket,
       CASE WHEN CAST(concat('0x', substr(md5(concat('42:', enrollment_id)), 1, 8)) AS BIGINT) % 100 < 70
            THEN 'train' ELSE 'holdout' END AS split
FROM v
