WITH shops AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(city_code, ' '), '[0-9]{1,9}')
         THEN CAST(trim(city_code, ' ') AS INTEGER) END AS city_number
  FROM shop_info
), covered AS (
  SELECT city_number, per_pay, time_bucket(INTERVAL 15 MINUTE, time_stamp) - to_minutes(15 * back) AS window_start
  FROM user_pay JOIN shops USING (shop_id), range(4) AS slides(back)
  WHERE time_stamp IS NOT NULL
)
SELECT city_number, window_start, window_start + INTERVAL 60 MINUTE AS window_end,
  count(*) AS payments, coalesce(sum(per_pay), 0)::BIGINT AS turnover
FROM covered
GROUP BY city_number, window_start
