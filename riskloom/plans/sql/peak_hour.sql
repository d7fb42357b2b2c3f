-- The UTC hour with the most rows, ties to the smallest hour.
SELECT ((epoch_us(TransactionStartTime) % 86400000000) // 3600000000)::INTEGER AS hour, count(*)::BIGINT AS n FROM transactions WHERE TransactionStartTime IS NOT NULL
GROUP BY 1 ORDER BY n DESC, hour ASC LIMIT 1
