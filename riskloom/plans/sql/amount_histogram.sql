-- 50 equal-width bins of the signed amounts, empty bins kept.
WITH v AS (SELECT Amount AS x FROM transactions WHERE Amount IS NOT NULL AND NOT isnan(Amount)),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi FROM v),
p AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS st,
             CASE WHEN lo = hi THEN 1.0 / 50 ELSE (hi - lo) / 50 END AS w FROM s WHERE n > 0),
b AS (SELECT least(floor((x - st) / w), 49)::INTEGER AS bin, count(*) AS n FROM v, p GROUP BY 1)
SELECT g.i::INTEGER AS bin, st + g.i * w AS lo, st + g.i * w + w AS hi, COALESCE(b.n, 0)::BIGINT AS n
FROM p CROSS JOIN range(50) AS g(i) LEFT JOIN b ON b.bin = g.i
