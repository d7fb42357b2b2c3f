-- UTC hour, month and English weekday name of every transaction.
SELECT TransactionId, TransactionStartTime,
       ((epoch_us(TransactionStartTime) % 86400000000) // 3600000000)::INTEGER AS TransactionHour,
       month((DATE '1970-01-01' + (epoch_us(TransactionStartTime) // 86400000000)::INTEGER))::INTEGER AS TransactionMonth,
       dayname((DATE '1970-01-01' + (epoch_us(TransactionStartTime) // 86400000000)::INTEGER)) AS TransactionDay
FROM transactions
