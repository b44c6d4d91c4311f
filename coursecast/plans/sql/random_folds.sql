-- Train rows of the 70/30 split, each assigned fold = hash of '43:<id>' mod 5.
SELECT enrollment_id, label,
       CAST(CAST(concat('0x', substr(md5(concat('43:', enrollment_id)), 1, 8)) AS BIGINT) % 5 AS INTEGER) AS fold
FROM v
WHERE CAST(concat('0x', substr(md5(concat('42:', enrollment_id)), 1, 8)) AS BIGINT) % 100 < 70
