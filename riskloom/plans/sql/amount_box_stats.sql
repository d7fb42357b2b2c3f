-- Quartiles, 1.5 IQR whiskers and outlier count of the amounts.
WITH v AS (SELECT Amount AS x FROM transactions WHERE Amount IS NOT NULL AND NOT isnan(Amount)),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3 FROM v)
SELECT count(*)::BIGINT AS n, q1, med AS median, q3, q3 - q1 AS iqr,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM v, q GROUP BY q1, med, q3
