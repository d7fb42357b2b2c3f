-- Customers, mean rows per customer, top category, credit share and peak hour.
WITH t AS (SELECT * REPLACE (CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount) FROM transactions),
cat AS (SELECT ProductCategory AS v FROM t WHERE ProductCategory IS NOT NULL GROUP BY 1
        ORDER BY count(*) DESC, v ASC LIMIT 1),
hr AS (SELECT ((epoch_us(TransactionStartTime) % 86400000000) // 3600000000)::INTEGER AS v FROM t WHERE TransactionStartTime IS NOT NULL GROUP BY 1
       ORDER BY count(*) DESC, v ASC LIMIT 1),
a AS (SELECT count(DISTINCT CustomerId) AS nc, count(CustomerId) AS kr, count(*) AS n,
             count(*) FILTER (WHERE Amount < 0) AS neg FROM t)
SELECT nc::BIGINT AS n_customers, kr / nc AS mean_tx_per_customer, (SELECT v FROM cat) AS top_category,
       100.0 * neg / n AS negative_pct, (SELECT v FROM hr)::INTEGER AS peak_hour
FROM a
