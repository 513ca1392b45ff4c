WITH spend AS (
  SELECT shop_id,
    CAST(sum(sent) AS BIGINT) AS payments,
    count(user_id) AS payers,
    CAST(per_pay * sum(sent) AS DOUBLE) / nullif(count(user_id), 0) AS avg_spend,
    max(per_pay * own) AS max_spend
  FROM (SELECT shop_id, user_id, count(*) AS sent, count(user_id) AS own FROM user_pay GROUP BY ALL)
  JOIN shop_info USING (shop_id)
  GROUP BY shop_id, per_pay
)
SELECT spend.*, 0.7::DOUBLE * (score / 5) + 0.3::DOUBLE * (avg_spend / nullif(max_spend, 0)) AS popularity
FROM spend JOIN shop_info USING (shop_id)
