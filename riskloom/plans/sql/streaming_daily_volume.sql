-- Rows per UTC event day, for days with at least one row.
SELECT (DATE '1970-01-01' + (epoch_us(TransactionStartTime) // 86400000000)::INTEGER) AS day, count(*)::BIGINT AS n
FROM transactions WHERE TransactionStartTime IS NOT NULL GROUP BY 1
