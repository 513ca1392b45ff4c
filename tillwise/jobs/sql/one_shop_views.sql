WITH seen AS (
  SELECT time_stamp::DATE AS view_date FROM user_view JOIN shop_info USING (shop_id) WHERE shop_id = 1197
), calendar AS (
  SELECT unnest(generate_series(min(view_date), max(view_date), INTERVAL 1 DAY))::DATE AS every_date FROM seen
)
SELECT grain, date_trunc(grain, every_date)::DATE AS period_start, 1197::BIGINT AS shop_id,
  count(view_date) AS views
FROM calendar LEFT JOIN seen ON view_date = every_date, unnest(['day', 'week', 'month']) AS grains(grain)
GROUP BY grain, period_start
