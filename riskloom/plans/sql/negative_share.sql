-- Share of all rows with a negative amount, in percent.
WITH t AS (SELECT * REPLACE (CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount) FROM transactions)
SELECT count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE Amount < 0)::BIGINT AS n_negative,
       100.0 * count(*) FILTER (WHERE Amount < 0) / count(*) AS negative_pct
FROM t
