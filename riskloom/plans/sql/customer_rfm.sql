-- Recency (whole days to the snapshot), Frequency and Monetary over debits.
WITH t AS (
  SELECT CustomerId, epoch_us(TransactionStartTime) AS us,
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS amt
  FROM transactions),
snap AS (SELECT max(us) + 86400000000 AS s FROM t)
SELECT CustomerId,
       COALESCE((max(snap.s) - max(us)) // 86400000000, 0)::BIGINT AS Recency,
       count(*) FILTER (WHERE amt > 0)::BIGINT AS Frequency,
       COALESCE(sum(amt) FILTER (WHERE amt > 0), 0)::DOUBLE AS Monetary
FROM t, snap
WHERE CustomerId IS NOT NULL
GROUP BY CustomerId
