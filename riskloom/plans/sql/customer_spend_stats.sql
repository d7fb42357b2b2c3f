-- Per customer: rows, net signed spend, its mean and sample deviation, fraud rows.
WITH t AS (SELECT * REPLACE (CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount) FROM transactions)
SELECT CustomerId,
       count(TransactionId)::BIGINT AS Tx_Count,
       COALESCE(sum(Amount), 0)::DOUBLE AS Total_Spend,
       avg(Amount)::DOUBLE AS Avg_Spend,
       stddev_samp(Amount)::DOUBLE AS Std_Spend,
       COALESCE(sum(FraudResult), 0)::BIGINT AS Fraud_Count
FROM t WHERE CustomerId IS NOT NULL GROUP BY CustomerId
