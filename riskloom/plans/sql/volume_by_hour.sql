-- Rows per UTC hour, all 24 hours.
WITH c AS (SELECT ((epoch_us(TransactionStartTime) % 86400000000) // 3600000000)::INTEGER AS hour, count(*) AS n FROM transactions WHERE TransactionStartTime IS NOT NULL GROUP BY 1)
SELECT g.i::INTEGER AS hour, COALESCE(c.n, 0)::BIGINT AS n FROM range(24) AS g(i) LEFT JOIN c ON c.hour = g.i
