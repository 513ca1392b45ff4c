SELECT grain, shop_id, date_trunc(grain, time_stamp)::DATE AS period_start,
  count(*) AS views, count(DISTINCT user_id) AS viewers
FROM user_view JOIN shop_info USING (shop_id), unnest(['day', 'week', 'month']) AS grains(grain)
GROUP BY ALL
