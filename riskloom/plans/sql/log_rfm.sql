-- ln(1 + x) of Recency, Frequency and Monetary.
WITH t AS (
  SELECT CustomerId, epoch_us(TransactionStartTime) AS us,
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS amt
  FROM transactions),
snap AS (SELECT max(us) + 86400000000 AS s FROM t)
SELECT CustomerId,
       ln(1 + COALESCE((max(snap.s) - max(us)) // 86400000000, 0)) AS log_recency,
       ln(1 + count(*) FILTER (WHERE amt > 0)) AS log_frequency,
       ln(1 + COALESCE(sum(amt) FILTER (WHERE amt > 0), 0)) AS log_monetary
FROM t, snap WHERE CustomerId IS NOT NULL GROUP BY CustomerId
