-- Latest transaction time over all rows plus exactly 24 hours.
SELECT make_timestamp(max(epoch_us(TransactionStartTime)) + 86400000000) AS snapshot
FROM transactions
