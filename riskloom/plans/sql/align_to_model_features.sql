-- Each customer's value of every feature of model risk_lr_b; features the table lacks are 0.
WITH cf AS (
WITH t AS (
  SELECT CustomerId, ProductCategory, ChannelId, epoch_us(TransactionStartTime) AS us,
         ((epoch_us(TransactionStartTime) % 86400000000) // 3600000000)::INTEGER AS h,
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS amt
  FROM transactions),
snap AS (SELECT max(us) + 86400000000 AS s FROM t),
a AS (
  SELECT CustomerId,
         COALESCE((max(snap.s) - max(us)) // 86400000000, 0)::BIGINT AS Recency,
         count(*) FILTER (WHERE amt > 0)::BIGINT AS Frequency,
         COALESCE(sum(amt) FILTER (WHERE amt > 0), 0)::DOUBLE AS Monetary,
         count(*) FILTER (WHERE ProductCategory = 'airtime')::BIGINT AS Cat_airtime,
         count(*) FILTER (WHERE ProductCategory = 'data_bundles')::BIGINT AS Cat_data_bundles,
         count(*) FILTER (WHERE ProductCategory = 'financial_services')::BIGINT AS Cat_financial_services,
         count(*) FILTER (WHERE ProductCategory = 'movies')::BIGINT AS Cat_movies,
         count(*) FILTER (WHERE ProductCategory = 'other')::BIGINT AS Cat_other,
         count(*) FILTER (WHERE ProductCategory = 'ticket')::BIGINT AS Cat_ticket,
         count(*) FILTER (WHERE ProductCategory = 'transport')::BIGINT AS Cat_transport,
         count(*) FILTER (WHERE ProductCategory = 'tv')::BIGINT AS Cat_tv,
         count(*) FILTER (WHERE ProductCategory = 'utility_bill')::BIGINT AS Cat_utility_bill,
         count(*) FILTER (WHERE ChannelId = 'ChannelId_1')::BIGINT AS Ch_ChannelId_1,
         count(*) FILTER (WHERE ChannelId = 'ChannelId_2')::BIGINT AS Ch_ChannelId_2,
         count(*) FILTER (WHERE ChannelId = 'ChannelId_3')::BIGINT AS Ch_ChannelId_3,
         count(*) FILTER (WHERE ChannelId = 'ChannelId_5')::BIGINT AS Ch_ChannelId_5,
         COALESCE(avg(h), 0)::DOUBLE AS Avg_Tx_Hour,
         COALESCE(stddev_samp(h), 0)::DOUBLE AS Std_Tx_Hour
  FROM t, snap WHERE CustomerId IS NOT NULL GROUP BY CustomerId),
b AS (SELECT min(Recency)::DOUBLE AS r0, max(Recency)::DOUBLE AS r1, min(Frequency)::DOUBLE AS f0,
             max(Frequency)::DOUBLE AS f1, min(Monetary) AS m0, max(Monetary) AS m1 FROM a)
SELECT CustomerId, Recency, Frequency, Monetary,
       Cat_airtime,
       Cat_data_bundles,
       Cat_financial_services,
       Cat_movies,
       Cat_other,
       Cat_ticket,
       Cat_transport,
       Cat_tv,
       Cat_utility_bill,
       Ch_ChannelId_1,
       Ch_ChannelId_2,
       Ch_ChannelId_3,
       Ch_ChannelId_5,
       Avg_Tx_Hour, Std_Tx_Hour,
       (CASE WHEN Ch_ChannelId_1 > 0 THEN (Ch_ChannelId_1 / (Ch_ChannelId_1 + Ch_ChannelId_2 + Ch_ChannelId_3 + Ch_ChannelId_5)::DOUBLE) * ln((Ch_ChannelId_1 + Ch_ChannelId_2 + Ch_ChannelId_3 + Ch_ChannelId_5)::DOUBLE / Ch_ChannelId_1) ELSE 0 END + CASE WHEN Ch_ChannelId_2 > 0 THEN (Ch_ChannelId_2 / (Ch_ChannelId_1 + Ch_ChannelId_2 + Ch_ChannelId_3 + Ch_ChannelId_5)::DOUBLE) * ln((Ch_ChannelId_1 + Ch_ChannelId_2 + Ch_ChannelId_3 + Ch_ChannelId_5)::DOUBLE / Ch_ChannelId_2) ELSE 0 END + CASE WHEN Ch_ChannelId_3 > 0 THEN (Ch_ChannelId_3 / (Ch_ChannelId_1 + Ch_ChannelId_2 + Ch_ChannelId_3 + Ch_ChannelId_5)::DOUBLE) * ln((Ch_ChannelId_1 + Ch_ChannelId_2 + Ch_ChannelId_3 + Ch_ChannelId_5)::DOUBLE / Ch_ChannelId_3) ELSE 0 END + CASE WHEN Ch_ChannelId_5 > 0 THEN (Ch_ChannelId_5 / (Ch_ChannelId_1 + Ch_ChannelId_2 + Ch_ChannelId_3 + Ch_ChannelId_5)::DOUBLE) * ln((Ch_ChannelId_1 + Ch_ChannelId_2 + Ch_ChannelId_3 + Ch_ChannelId_5)::DOUBLE / Ch_ChannelId_5) ELSE 0 END)::DOUBLE AS Channel_Diversity,
       (CASE WHEN Cat_airtime > 0 THEN (Cat_airtime / (Cat_airtime + Cat_data_bundles + Cat_financial_services + Cat_movies + Cat_other + Cat_ticket + Cat_transport + Cat_tv + Cat_utility_bill)::DOUBLE) * ln((Cat_airtime + Cat_data_bundles + Cat_financial_services + Cat_movies + Cat_other + Cat_ticket + Cat_transport + Cat_tv + Cat_utility_bill)::DOUBLE / Cat_airtime) ELSE 0 END + CASE WHEN Cat_data_bundles > 0 THEN (Cat_data_bundles / (Cat_airtime + Cat_data_bundles + Cat_financial_services + Cat_movies + Cat_other + Cat_ticket + Cat_transport + Cat_tv + Cat_utility_bill)::DOUBLE) * ln((Cat_airtime + Cat_data_bundles + Cat_financial_services + Cat_movies + Cat_other + Cat_ticket + Cat_transport + Cat_tv + Cat_utility_bill)::DOUBLE / Cat_data_bundles) ELSE 0 END + CASE WHEN Cat_financial_services > 0 THEN (Cat_financial_services / (Cat_airtime + Cat_data_bundles + Cat_financial_services + Cat_movies + Cat_other + Cat_ticket + Cat_transport + Cat_tv + Cat_utility_bill)::DOUBLE) * ln((Cat_airtime + Cat_data_bundles + Cat_financial_services + Cat_movies + Cat_other + Cat_ticket + Cat_transport + Cat_tv + Cat_utility_bill)::DOUBLE / Cat_financial_services) ELSE 0 END + CASE WHEN Cat_movies > 0 THEN (Cat_movies / (Cat_airtime + Cat_data_bundles + Cat_financial_services + Cat_movies + Cat_other + Cat_ticket + Cat_transport + Cat_tv + Cat_utility_bill)::DOUBLE) * ln((Cat_airtime + Cat_data_bundles + Cat_financial_services + Cat_movies + Cat_other + Cat_ticket + Cat_transport + Cat_tv + Cat_utility_bill)::DOUBLE / Cat_movies) ELSE 0 END + CASE WHEN Cat_other > 0 THEN (Cat_other / (Cat_airtime + Cat_data_bundles + Cat_financial_services + Cat_movies + Cat_other + Cat_ticket + Cat_transport + Cat_tv + Cat_utility_bill)::DOUBLE) * ln((Cat_airtime + Cat_data_bundles + Cat_financial_services + Cat_movies + Cat_other + Cat_ticket + Cat_transport + Cat_tv + Cat_utility_bill)::DOUBLE / Cat_other) ELSE 0 END + CASE WHEN Cat_ticket > 0 THEN (Cat_ticket / (Cat_airtime + Cat_data_bundles + Cat_financial_services + Cat_movies + Cat_other + Cat_ticket + Cat_transport + Cat_tv + Cat_utility_bill)::DOUBLE) * ln((Cat_airtime + Cat_data_bundles + Cat_financial_services + Cat_movies + Cat_other + Cat_ticket + Cat_transport + Cat_tv + Cat_utility_bill)::DOUBLE / Cat_ticket) ELSE 0 END + CASE WHEN Cat_transport > 0 THEN (Cat_transport / (Cat_airtime + Cat_data_bundles + Cat_financial_services + Cat_movies + Cat_other + Cat_ticket + Cat_transport + Cat_tv + Cat_utility_bill)::DOUBLE) * ln((Cat_airtime + Cat_data_bundles + Cat_financial_services + Cat_movies + Cat_other + Cat_ticket + Cat_transport + Cat_tv + Cat_utility_bill)::DOUBLE / Cat_transport) ELSE 0 END + CASE WHEN Cat_tv > 0 THEN (Cat_tv / (Cat_airtime + Cat_data_bundles + Cat_financial_services + Cat_movies + Cat_other + Cat_ticket + Cat_transport + Cat_tv + Cat_utility_bill)::DOUBLE) * ln((Cat_airtime + Cat_data_bundles + Cat_financial_services + Cat_movies + Cat_other + Cat_ticket + Cat_transport + Cat_tv + Cat_utility_bill)::DOUBLE / Cat_tv) ELSE 0 END + CASE WHEN Cat_utility_bill > 0 THEN (Cat_utility_bill / (Cat_airtime + Cat_data_bundles + Cat_financial_services + Cat_movies + Cat_other + Cat_ticket + Cat_transport + Cat_tv + Cat_utility_bill)::DOUBLE) * ln((Cat_airtime + Cat_data_bundles + Cat_financial_services + Cat_movies + Cat_other + Cat_ticket + Cat_transport + Cat_tv + Cat_utility_bill)::DOUBLE / Cat_utility_bill) ELSE 0 END)::DOUBLE AS Category_Diversity,
       COALESCE(CASE WHEN r1 > r0 AND f1 > f0 AND m1 > m0
                     THEN (Frequency - f0) / (f1 - f0) + (Monetary - m0) / (m1 - m0) - (Recency - r0) / (r1 - r0) END,
                0)::DOUBLE AS Engagement_Score
FROM a, b
),
l AS (
  SELECT CustomerId, 'Recency' AS feature, Recency::DOUBLE AS value FROM cf
  UNION ALL SELECT CustomerId, 'Frequency' AS feature, Frequency::DOUBLE AS value FROM cf
  UNION ALL SELECT CustomerId, 'Monetary' AS feature, Monetary::DOUBLE AS value FROM cf
  UNION ALL SELECT CustomerId, 'Cat_airtime' AS feature, Cat_airtime::DOUBLE AS value FROM cf
  UNION ALL SELECT CustomerId, 'Cat_data_bundles' AS feature, Cat_data_bundles::DOUBLE AS value FROM cf
  UNION ALL SELECT CustomerId, 'Cat_financial_services' AS feature, Cat_financial_services::DOUBLE AS value FROM cf
  UNION ALL SELECT CustomerId, 'Cat_movies' AS feature, Cat_movies::DOUBLE AS value FROM cf
  UNION ALL SELECT CustomerId, 'Cat_other' AS feature, Cat_other::DOUBLE AS value FROM cf
  UNION ALL SELECT CustomerId, 'Cat_ticket' AS feature, Cat_ticket::DOUBLE AS value FROM cf
  UNION ALL SELECT CustomerId, 'Cat_transport' AS feature, Cat_transport::DOUBLE AS value FROM cf
  UNION ALL SELECT CustomerId, 'Cat_tv' AS feature, Cat_tv::DOUBLE AS value FROM cf
  UNION ALL SELECT CustomerId, 'Cat_utility_bill' AS feature, Cat_utility_bill::DOUBLE AS value FROM cf
  UNION ALL SELECT CustomerId, 'Ch_ChannelId_1' AS feature, Ch_ChannelId_1::DOUBLE AS value FROM cf
  UNION ALL SELECT CustomerId, 'Ch_ChannelId_2' AS feature, Ch_ChannelId_2::DOUBLE AS value FROM cf
  UNION ALL SELECT CustomerId, 'Ch_ChannelId_3' AS feature, Ch_ChannelId_3::DOUBLE AS value FROM cf
  UNION ALL SELECT CustomerId, 'Ch_ChannelId_5' AS feature, Ch_ChannelId_5::DOUBLE AS value FROM cf
  UNION ALL SELECT CustomerId, 'Avg_Tx_Hour' AS feature, Avg_Tx_Hour::DOUBLE AS value FROM cf
  UNION ALL SELECT CustomerId, 'Std_Tx_Hour' AS feature, Std_Tx_Hour::DOUBLE AS value FROM cf
  UNION ALL SELECT CustomerId, 'Channel_Diversity' AS feature, Channel_Diversity::DOUBLE AS value FROM cf
  UNION ALL SELECT CustomerId, 'Category_Diversity' AS feature, Category_Diversity::DOUBLE AS value FROM cf
  UNION ALL SELECT CustomerId, 'Engagement_Score' AS feature, Engagement_Score::DOUBLE AS value FROM cf),
m AS (SELECT DISTINCT feature FROM model_weights WHERE model_id = 'risk_lr_b' AND feature <> '(intercept)')
SELECT k.CustomerId, m.feature, COALESCE(l.value, 0)::DOUBLE AS value
FROM (SELECT CustomerId FROM cf) AS k CROSS JOIN m
LEFT JOIN l ON l.CustomerId = k.CustomerId AND l.feature = m.feature
