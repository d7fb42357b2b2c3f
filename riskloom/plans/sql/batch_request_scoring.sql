-- Score every received request with stored model risk_lr_a; rejected rows keep a reason.
WITH r0 AS (
  SELECT request_id, received_at, client, body,
         body IS NOT NULL AND trim(body) <> '' AND json_valid(body)
             AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AS ok
  FROM score_requests),
r AS (SELECT *, CASE WHEN ok THEN body END AS jb FROM r0),
s1 AS (
  SELECT request_id, received_at, client, ok, body,
         json_extract_string(jb, '$.Recency') AS s_Recency,
         json_extract_string(jb, '$.Frequency') AS s_Frequency,
         json_extract_string(jb, '$.Monetary') AS s_Monetary,
         json_extract_string(jb, '$.Cat_airtime') AS s_Cat_airtime,
         json_extract_string(jb, '$.Cat_data_bundles') AS s_Cat_data_bundles,
         json_extract_string(jb, '$.Cat_financial_services') AS s_Cat_financial_services,
         json_extract_string(jb, '$.Cat_movies') AS s_Cat_movies,
         json_extract_string(jb, '$.Cat_other') AS s_Cat_other,
         json_extract_string(jb, '$.Cat_ticket') AS s_Cat_ticket,
         json_extract_string(jb, '$.Cat_transport') AS s_Cat_transport,
         json_extract_string(jb, '$.Cat_tv') AS s_Cat_tv,
         json_extract_string(jb, '$.Cat_utility_bill') AS s_Cat_utility_bill,
         json_extract_string(jb, '$.Ch_ChannelId_1') AS s_Ch_ChannelId_1,
         json_extract_string(jb, '$.Ch_ChannelId_2') AS s_Ch_ChannelId_2,
         json_extract_string(jb, '$.Ch_ChannelId_3') AS s_Ch_ChannelId_3,
         json_extract_string(jb, '$.Ch_ChannelId_5') AS s_Ch_ChannelId_5,
         json_extract_string(jb, '$.Avg_Tx_Hour') AS s_Avg_Tx_Hour,
         json_extract_string(jb, '$.Std_Tx_Hour') AS s_Std_Tx_Hour,
         json_extract_string(jb, '$.Channel_Diversity') AS s_Channel_Diversity,
         json_extract_string(jb, '$.Category_Diversity') AS s_Category_Diversity,
         json_extract_string(jb, '$.Engagement_Score') AS s_Engagement_Score
  FROM r),
s2 AS (
  SELECT *,
         CASE WHEN regexp_full_match(s_Recency, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_Recency) AS DOUBLE) END AS d_Recency,
         CASE WHEN regexp_full_match(s_Frequency, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_Frequency) AS DOUBLE) END AS d_Frequency,
         CASE WHEN regexp_full_match(s_Monetary, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_Monetary) AS DOUBLE) END AS d_Monetary,
         CASE WHEN regexp_full_match(s_Cat_airtime, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_Cat_airtime) AS DOUBLE) END AS d_Cat_airtime,
         CASE WHEN regexp_full_match(s_Cat_data_bundles, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_Cat_data_bundles) AS DOUBLE) END AS d_Cat_data_bundles,
         CASE WHEN regexp_full_match(s_Cat_financial_services, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_Cat_financial_services) AS DOUBLE) END AS d_Cat_financial_services,
         CASE WHEN regexp_full_match(s_Cat_movies, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_Cat_movies) AS DOUBLE) END AS d_Cat_movies,
         CASE WHEN regexp_full_match(s_Cat_other, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_Cat_other) AS DOUBLE) END AS d_Cat_other,
         CASE WHEN regexp_full_match(s_Cat_ticket, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_Cat_ticket) AS DOUBLE) END AS d_Cat_ticket,
         CASE WHEN regexp_full_match(s_Cat_transport, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_Cat_transport) AS DOUBLE) END AS d_Cat_transport,
         CASE WHEN regexp_full_match(s_Cat_tv, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_Cat_tv) AS DOUBLE) END AS d_Cat_tv,
         CASE WHEN regexp_full_match(s_Cat_utility_bill, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_Cat_utility_bill) AS DOUBLE) END AS d_Cat_utility_bill,
         CASE WHEN regexp_full_match(s_Ch_ChannelId_1, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_Ch_ChannelId_1) AS DOUBLE) END AS d_Ch_ChannelId_1,
         CASE WHEN regexp_full_match(s_Ch_ChannelId_2, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_Ch_ChannelId_2) AS DOUBLE) END AS d_Ch_ChannelId_2,
         CASE WHEN regexp_full_match(s_Ch_ChannelId_3, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_Ch_ChannelId_3) AS DOUBLE) END AS d_Ch_ChannelId_3,
         CASE WHEN regexp_full_match(s_Ch_ChannelId_5, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_Ch_ChannelId_5) AS DOUBLE) END AS d_Ch_ChannelId_5,
         CASE WHEN regexp_full_match(s_Avg_Tx_Hour, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_Avg_Tx_Hour) AS DOUBLE) END AS d_Avg_Tx_Hour,
         CASE WHEN regexp_full_match(s_Std_Tx_Hour, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_Std_Tx_Hour) AS DOUBLE) END AS d_Std_Tx_Hour,
         CASE WHEN regexp_full_match(s_Channel_Diversity, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_Channel_Diversity) AS DOUBLE) END AS d_Channel_Diversity,
         CASE WHEN regexp_full_match(s_Category_Diversity, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_Category_Diversity) AS DOUBLE) END AS d_Category_Diversity,
         CASE WHEN regexp_full_match(s_Engagement_Score, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(s_Engagement_Score) AS DOUBLE) END AS d_Engagement_Score
  FROM s1),
s3 AS (
  SELECT *,
         CASE WHEN body IS NULL THEN 'body is missing' WHEN trim(body) = '' THEN 'body is empty'
              WHEN NOT ok THEN 'body is not a complete JSON object'
              ELSE NULLIF(concat_ws('; ',
                CASE WHEN s_Recency IS NULL THEN 'Recency is required' WHEN d_Recency IS NULL THEN 'Recency is not a number' END,
                CASE WHEN s_Frequency IS NULL THEN 'Frequency is required' WHEN d_Frequency IS NULL THEN 'Frequency is not a number' END,
                CASE WHEN s_Monetary IS NULL THEN 'Monetary is required' WHEN d_Monetary IS NULL THEN 'Monetary is not a number' END,
                CASE WHEN s_Cat_airtime IS NULL THEN NULL WHEN d_Cat_airtime IS NULL THEN 'Cat_airtime is not a number' WHEN d_Cat_airtime <> floor(d_Cat_airtime) THEN 'Cat_airtime is not a whole count' END,
                CASE WHEN s_Cat_data_bundles IS NULL THEN NULL WHEN d_Cat_data_bundles IS NULL THEN 'Cat_data_bundles is not a number' WHEN d_Cat_data_bundles <> floor(d_Cat_data_bundles) THEN 'Cat_data_bundles is not a whole count' END,
                CASE WHEN s_Cat_financial_services IS NULL THEN NULL WHEN d_Cat_financial_services IS NULL THEN 'Cat_financial_services is not a number' WHEN d_Cat_financial_services <> floor(d_Cat_financial_services) THEN 'Cat_financial_services is not a whole count' END,
                CASE WHEN s_Cat_movies IS NULL THEN NULL WHEN d_Cat_movies IS NULL THEN 'Cat_movies is not a number' WHEN d_Cat_movies <> floor(d_Cat_movies) THEN 'Cat_movies is not a whole count' END,
                CASE WHEN s_Cat_other IS NULL THEN NULL WHEN d_Cat_other IS NULL THEN 'Cat_other is not a number' WHEN d_Cat_other <> floor(d_Cat_other) THEN 'Cat_other is not a whole count' END,
                CASE WHEN s_Cat_ticket IS NULL THEN NULL WHEN d_Cat_ticket IS NULL THEN 'Cat_ticket is not a number' WHEN d_Cat_ticket <> floor(d_Cat_ticket) THEN 'Cat_ticket is not a whole count' END,
                CASE WHEN s_Cat_transport IS NULL THEN NULL WHEN d_Cat_transport IS NULL THEN 'Cat_transport is not a number' WHEN d_Cat_transport <> floor(d_Cat_transport) THEN 'Cat_transport is not a whole count' END,
                CASE WHEN s_Cat_tv IS NULL THEN NULL WHEN d_Cat_tv IS NULL THEN 'Cat_tv is not a number' WHEN d_Cat_tv <> floor(d_Cat_tv) THEN 'Cat_tv is not a whole count' END,
                CASE WHEN s_Cat_utility_bill IS NULL THEN NULL WHEN d_Cat_utility_bill IS NULL THEN 'Cat_utility_bill is not a number' WHEN d_Cat_utility_bill <> floor(d_Cat_utility_bill) THEN 'Cat_utility_bill is not a whole count' END,
                CASE WHEN s_Ch_ChannelId_1 IS NULL THEN NULL WHEN d_Ch_ChannelId_1 IS NULL THEN 'Ch_ChannelId_1 is not a number' WHEN d_Ch_ChannelId_1 <> floor(d_Ch_ChannelId_1) THEN 'Ch_ChannelId_1 is not a whole count' END,
                CASE WHEN s_Ch_ChannelId_2 IS NULL THEN NULL WHEN d_Ch_ChannelId_2 IS NULL THEN 'Ch_ChannelId_2 is not a number' WHEN d_Ch_ChannelId_2 <> floor(d_Ch_ChannelId_2) THEN 'Ch_ChannelId_2 is not a whole count' END,
                CASE WHEN s_Ch_ChannelId_3 IS NULL THEN NULL WHEN d_Ch_ChannelId_3 IS NULL THEN 'Ch_ChannelId_3 is not a number' WHEN d_Ch_ChannelId_3 <> floor(d_Ch_ChannelId_3) THEN 'Ch_ChannelId_3 is not a whole count' END,
                CASE WHEN s_Ch_ChannelId_5 IS NULL THEN NULL WHEN d_Ch_ChannelId_5 IS NULL THEN 'Ch_ChannelId_5 is not a number' WHEN d_Ch_ChannelId_5 <> floor(d_Ch_ChannelId_5) THEN 'Ch_ChannelId_5 is not a whole count' END,
                CASE WHEN s_Avg_Tx_Hour IS NULL THEN NULL WHEN d_Avg_Tx_Hour IS NULL THEN 'Avg_Tx_Hour is not a number' END,
                CASE WHEN s_Std_Tx_Hour IS NULL THEN NULL WHEN d_Std_Tx_Hour IS NULL THEN 'Std_Tx_Hour is not a number' END,
                CASE WHEN s_Channel_Diversity IS NULL THEN NULL WHEN d_Channel_Diversity IS NULL THEN 'Channel_Diversity is not a number' END,
                CASE WHEN s_Category_Diversity IS NULL THEN NULL WHEN d_Category_Diversity IS NULL THEN 'Category_Diversity is not a number' END,
                CASE WHEN s_Engagement_Score IS NULL THEN NULL WHEN d_Engagement_Score IS NULL THEN 'Engagement_Score is not a number' END), '') END AS error
  FROM s2),
v AS (
  SELECT request_id, received_at, client, error IS NULL AS valid, error,
         CASE WHEN error IS NULL THEN CASE WHEN s_Recency IS NULL THEN NULL ELSE d_Recency END END::DOUBLE AS Recency,
         CASE WHEN error IS NULL THEN CASE WHEN s_Frequency IS NULL THEN NULL ELSE d_Frequency END END::DOUBLE AS Frequency,
         CASE WHEN error IS NULL THEN CASE WHEN s_Monetary IS NULL THEN NULL ELSE d_Monetary END END::DOUBLE AS Monetary,
         CASE WHEN error IS NULL THEN CASE WHEN s_Cat_airtime IS NULL THEN 0.0 ELSE d_Cat_airtime END END::BIGINT AS Cat_airtime,
         CASE WHEN error IS NULL THEN CASE WHEN s_Cat_data_bundles IS NULL THEN 0.0 ELSE d_Cat_data_bundles END END::BIGINT AS Cat_data_bundles,
         CASE WHEN error IS NULL THEN CASE WHEN s_Cat_financial_services IS NULL THEN 0.0 ELSE d_Cat_financial_services END END::BIGINT AS Cat_financial_services,
         CASE WHEN error IS NULL THEN CASE WHEN s_Cat_movies IS NULL THEN 0.0 ELSE d_Cat_movies END END::BIGINT AS Cat_movies,
         CASE WHEN error IS NULL THEN CASE WHEN s_Cat_other IS NULL THEN 0.0 ELSE d_Cat_other END END::BIGINT AS Cat_other,
         CASE WHEN error IS NULL THEN CASE WHEN s_Cat_ticket IS NULL THEN 0.0 ELSE d_Cat_ticket END END::BIGINT AS Cat_ticket,
         CASE WHEN error IS NULL THEN CASE WHEN s_Cat_transport IS NULL THEN 0.0 ELSE d_Cat_transport END END::BIGINT AS Cat_transport,
         CASE WHEN error IS NULL THEN CASE WHEN s_Cat_tv IS NULL THEN 0.0 ELSE d_Cat_tv END END::BIGINT AS Cat_tv,
         CASE WHEN error IS NULL THEN CASE WHEN s_Cat_utility_bill IS NULL THEN 0.0 ELSE d_Cat_utility_bill END END::BIGINT AS Cat_utility_bill,
         CASE WHEN error IS NULL THEN CASE WHEN s_Ch_ChannelId_1 IS NULL THEN 0.0 ELSE d_Ch_ChannelId_1 END END::BIGINT AS Ch_ChannelId_1,
         CASE WHEN error IS NULL THEN CASE WHEN s_Ch_ChannelId_2 IS NULL THEN 0.0 ELSE d_Ch_ChannelId_2 END END::BIGINT AS Ch_ChannelId_2,
         CASE WHEN error IS NULL THEN CASE WHEN s_Ch_ChannelId_3 IS NULL THEN 0.0 ELSE d_Ch_ChannelId_3 END END::BIGINT AS Ch_ChannelId_3,
         CASE WHEN error IS NULL THEN CASE WHEN s_Ch_ChannelId_5 IS NULL THEN 0.0 ELSE d_Ch_ChannelId_5 END END::BIGINT AS Ch_ChannelId_5,
         CASE WHEN error IS NULL THEN CASE WHEN s_Avg_Tx_Hour IS NULL THEN 0.0 ELSE d_Avg_Tx_Hour END END::DOUBLE AS Avg_Tx_Hour,
         CASE WHEN error IS NULL THEN CASE WHEN s_Std_Tx_Hour IS NULL THEN 0.0 ELSE d_Std_Tx_Hour END END::DOUBLE AS Std_Tx_Hour,
         CASE WHEN error IS NULL THEN CASE WHEN s_Channel_Diversity IS NULL THEN 0.0 ELSE d_Channel_Diversity END END::DOUBLE AS Channel_Diversity,
         CASE WHEN error IS NULL THEN CASE WHEN s_Category_Diversity IS NULL THEN 0.0 ELSE d_Category_Diversity END END::DOUBLE AS Category_Diversity,
         CASE WHEN error IS NULL THEN CASE WHEN s_Engagement_Score IS NULL THEN 0.0 ELSE d_Engagement_Score END END::DOUBLE AS Engagement_Score
  FROM s3),
p AS (
  SELECT *, CASE WHEN valid THEN 1 / (1 + exp(-(
          COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = '(intercept)'), 0)
          + COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = 'Recency'), 0) * Recency
          + COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = 'Frequency'), 0) * Frequency
          + COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = 'Monetary'), 0) * Monetary
          + COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = 'Cat_airtime'), 0) * Cat_airtime
          + COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = 'Cat_data_bundles'), 0) * Cat_data_bundles
          + COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = 'Cat_financial_services'), 0) * Cat_financial_services
          + COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = 'Cat_movies'), 0) * Cat_movies
          + COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = 'Cat_other'), 0) * Cat_other
          + COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = 'Cat_ticket'), 0) * Cat_ticket
          + COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = 'Cat_transport'), 0) * Cat_transport
          + COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = 'Cat_tv'), 0) * Cat_tv
          + COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = 'Cat_utility_bill'), 0) * Cat_utility_bill
          + COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = 'Ch_ChannelId_1'), 0) * Ch_ChannelId_1
          + COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = 'Ch_ChannelId_2'), 0) * Ch_ChannelId_2
          + COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = 'Ch_ChannelId_3'), 0) * Ch_ChannelId_3
          + COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = 'Ch_ChannelId_5'), 0) * Ch_ChannelId_5
          + COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = 'Avg_Tx_Hour'), 0) * Avg_Tx_Hour
          + COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = 'Std_Tx_Hour'), 0) * Std_Tx_Hour
          + COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = 'Channel_Diversity'), 0) * Channel_Diversity
          + COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = 'Category_Diversity'), 0) * Category_Diversity
          + COALESCE((SELECT max(weight) FROM model_weights WHERE model_id = 'risk_lr_a' AND feature = 'Engagement_Score'), 0) * Engagement_Score))) END AS p
  FROM v)
SELECT request_id, received_at, CASE WHEN p IS NULL THEN NULL WHEN p > 0.5 THEN 1 ELSE 0 END::INTEGER AS risk, p AS risk_probability,
       CASE WHEN p IS NULL THEN NULL WHEN p > 0.5 THEN 'High Risk' ELSE 'Low Risk' END AS label,
       floor(850 - 550 * p)::INTEGER AS credit_score,
       CASE WHEN p <= 0.2 THEN 'Good (Low Risk)' WHEN p > 0.2 THEN 'High Risk' END AS policy_label, error
FROM p
