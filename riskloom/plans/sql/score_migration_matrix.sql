-- Customers per month, credit score band a month earlier (0: none) and band now.
WITH t AS (
  SELECT CustomerId, ProductCategory AS cat, ChannelId AS ch, epoch_us(TransactionStartTime) AS us,
         (epoch_us(TransactionStartTime) % 86400000000) // 3600000000 AS h,
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS amt
  FROM transactions WHERE TransactionStartTime IS NOT NULL),
cuts AS (
  SELECT m::DATE AS month, epoch_us(m) AS cut
  FROM (SELECT unnest(generate_series(date_trunc('month', make_timestamp(min(us))), make_timestamp(max(us)), INTERVAL 1 MONTH)) AS m FROM t)
  WHERE epoch_us(m) > (SELECT min(us) FROM t)),
a AS (
  SELECT month, CustomerId, ((any_value(cut) - max(us)) // 86400000000)::DOUBLE AS Recency,
         count(*) FILTER (WHERE amt > 0)::DOUBLE AS Frequency, COALESCE(sum(amt) FILTER (WHERE amt > 0), 0)::DOUBLE AS Monetary,
         avg(h)::DOUBLE AS Avg_Tx_Hour, COALESCE(stddev_samp(h), 0)::DOUBLE AS Std_Tx_Hour
  FROM t JOIN cuts ON us < cut WHERE CustomerId IS NOT NULL GROUP BY ALL),
counts AS (
  SELECT month, CustomerId, feature, count(*)::DOUBLE AS n
  FROM (SELECT us, CustomerId, unnest(['Cat_' || cat, 'Ch_' || ch]) AS feature FROM t) JOIN cuts ON us < cut
  WHERE CustomerId IS NOT NULL AND feature IN (SELECT field FROM request_fields) GROUP BY ALL),
spread AS (
  SELECT month, CustomerId, CASE WHEN feature LIKE 'Cat\_%' ESCAPE '\' THEN 'Category_Diversity' ELSE 'Channel_Diversity' END AS feature,
         ln(sum(n)) - sum(n * ln(n)) / sum(n) AS x
  FROM counts GROUP BY ALL),
b AS (SELECT month, min(Recency) AS r0, max(Recency) AS r1, min(Frequency) AS f0, max(Frequency) AS f1,
             min(Monetary) AS m0, max(Monetary) AS m1 FROM a GROUP BY month),
e AS (
  SELECT month, CustomerId, 'Engagement_Score' AS feature,
         CASE WHEN r1 > r0 AND f1 > f0 AND m1 > m0
              THEN (Frequency - f0) / (f1 - f0) + (Monetary - m0) / (m1 - m0) - (Recency - r0) / (r1 - r0) ELSE 0 END AS x
  FROM a JOIN b USING (month)),
long AS (
  SELECT month, CustomerId, feature, x FROM a UNPIVOT (x FOR feature IN (Recency, Frequency, Monetary, Avg_Tx_Hour, Std_Tx_Hour))
  UNION ALL SELECT * FROM counts UNION ALL SELECT * FROM spread UNION ALL SELECT * FROM e
  UNION ALL SELECT month, CustomerId, '(intercept)', 1 FROM a),
w AS (SELECT DISTINCT feature, weight FROM model_weights WHERE model_id = 'risk_lr_a'),
s AS (SELECT month, CustomerId, 1 / (1 + exp(-sum(weight * x))) AS p FROM long JOIN w USING (feature) GROUP BY ALL),
bands AS (SELECT month, CustomerId, least(300 + 50 * floor((floor(850 - 550 * p) - 300) / 50), 800)::INTEGER AS band FROM s)
SELECT now.month, COALESCE(before.band, 0)::INTEGER AS from_band, now.band AS to_band, count(*)::BIGINT AS n
FROM bands AS now LEFT JOIN bands AS before
  ON before.CustomerId = now.CustomerId AND before.month = (now.month - INTERVAL 1 MONTH)::DATE
GROUP BY ALL
