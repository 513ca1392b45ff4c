WITH seen AS (
  SELECT shop_id, count(*) AS views FROM user_view GROUP BY ALL
), paid AS (
  SELECT shop_id, count(*) AS sent, count(DISTINCT user_id) AS users FROM user_pay GROUP BY ALL
)
SELECT shop_id, row_number() OVER (ORDER BY views DESC, shop_id) AS place, views,
  views / sum(views) OVER () AS view_share, city_name,
  coalesce(sent, 0) AS payments, coalesce(users, 0) AS payers, per_pay * sent / nullif(users, 0) AS avg_spend
FROM seen JOIN shop_info USING (shop_id) LEFT JOIN paid USING (shop_id)
