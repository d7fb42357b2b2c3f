-- Rows per UTC day from the first to the last day, empty days as 0.
WITH c AS (SELECT (DATE '1970-01-01' + (epoch_us(TransactionStartTime) // 86400000000)::INTEGER) AS day, count(*) AS n FROM transactions WHERE TransactionStartTime IS NOT NULL GROUP BY 1),
e AS (SELECT min(day) AS d0, max(day) AS d1 FROM c)
SELECT CAST(g.day AS DATE) AS day, COALESCE(c.n, 0)::BIGINT AS n
FROM e CROSS JOIN generate_series(e.d0, e.d1, INTERVAL 1 DAY) AS g(day) LEFT JOIN c ON c.day = CAST(g.day AS DATE)
