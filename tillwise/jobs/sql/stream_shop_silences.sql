WITH paid AS (
  SELECT DISTINCT shop_id, time_stamp FROM user_pay JOIN shop_info USING (shop_id) WHERE time_stamp IS NOT NULL
), gaps AS (
  SELECT shop_id, time_stamp AS silent_from,
    lead(time_stamp) OVER (PARTITION BY shop_id ORDER BY time_stamp) AS resumed_at,
    max(time_stamp) OVER () AS latest
  FROM paid
)
SELECT shop_id, silent_from, resumed_at,
  (epoch_us(coalesce(resumed_at, latest)) - epoch_us(silent_from)) // 3600000000 AS silent_hours
FROM gaps
WHERE coalesce(resumed_at, latest) > silent_from + INTERVAL 168 HOUR
