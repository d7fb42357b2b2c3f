-- Gaussian kernel density of the amounts on 200 points, bandwidth s * n^(-1/5).
WITH v AS (SELECT Amount AS x FROM transactions WHERE Amount IS NOT NULL AND NOT isnan(Amount)),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
p AS (SELECT n, sd * pow(n, -0.2) AS h, lo, (hi - lo) / 199 AS step FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT r.i::INTEGER AS point, lo + r.i * step AS gx FROM p CROSS JOIN range(200) AS r(i))
SELECT g.point, g.gx AS x, sum(exp(-pow((g.gx - v.x) / p.h, 2) / 2)) / (p.n * p.h * sqrt(2 * pi())) AS density
FROM g CROSS JOIN v CROSS JOIN p GROUP BY g.point, g.gx, p.n, p.h
