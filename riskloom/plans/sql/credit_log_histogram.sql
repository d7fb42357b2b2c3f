-- 50 log10-width bins of the absolute credit amounts.
WITH v AS (SELECT -Amount AS x FROM transactions WHERE Amount < 0 AND NOT isnan(Amount)),
s AS (SELECT count(*) AS n, log10(min(x)) AS a, log10(max(x)) AS b, min(x) = max(x) AS same FROM v),
p AS (SELECT CASE WHEN same THEN a - 0.5 ELSE a END AS st,
             CASE WHEN same THEN 1.0 / 50 ELSE (b - a) / 50 END AS w FROM s WHERE n > 0),
c AS (SELECT least(floor((log10(x) - st) / w), 49)::INTEGER AS bin, count(*) AS n FROM v, p GROUP BY 1)
SELECT g.i::INTEGER AS bin, pow(10, st + g.i * w) AS lo, pow(10, st + g.i * w + w) AS hi,
       COALESCE(c.n, 0)::BIGINT AS n
FROM p CROSS JOIN range(50) AS g(i) LEFT JOIN c ON c.bin = g.i
