-- f_norm + m_norm - r_norm; 0 for everyone when any of the three is constant.
WITH t AS (
  SELECT CustomerId, epoch_us(TransactionStartTime) AS us,
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS amt
  FROM transactions),
snap AS (SELECT max(us) + 86400000000 AS s FROM t),
rfm AS (
  SELECT CustomerId,
         COALESCE((max(snap.s) - max(us)) // 86400000000, 0)::DOUBLE AS r,
         (count(*) FILTER (WHERE amt > 0))::DOUBLE AS f,
         COALESCE(sum(amt) FILTER (WHERE amt > 0), 0)::DOUBLE AS m
  FROM t, snap WHERE CustomerId IS NOT NULL GROUP BY CustomerId),
b AS (SELECT min(r) AS r0, max(r) AS r1, min(f) AS f0, max(f) AS f1, min(m) AS m0, max(m) AS m1 FROM rfm)
SELECT CustomerId,
       COALESCE(CASE WHEN r1 > r0 AND f1 > f0 AND m1 > m0
                     THEN (f - f0) / (f1 - f0) + (m - m0) / (m1 - m0) - (r - r0) / (r1 - r0) END, 0)::DOUBLE
         AS Engagement_Score
FROM rfm, b
