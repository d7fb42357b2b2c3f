-- Mean and sample deviation of the UTC hour per customer, 0 when undefined.
WITH t AS (
  SELECT CustomerId,
         ((epoch_us(TransactionStartTime) % 86400000000) // 3600000000)::INTEGER AS h
  FROM transactions WHERE CustomerId IS NOT NULL)
SELECT CustomerId,
       COALESCE(avg(h), 0)::DOUBLE AS Avg_Tx_Hour,
       COALESCE(stddev_samp(h), 0)::DOUBLE AS Std_Tx_Hour
FROM t GROUP BY CustomerId
