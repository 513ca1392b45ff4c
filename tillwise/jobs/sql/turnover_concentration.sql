WITH earning AS (
  SELECT shop_id, per_pay * count(*) AS turnover
  FROM user_pay JOIN shop_info USING (shop_id) WHERE per_pay > 0 GROUP BY shop_id, per_pay
), ranked AS (
  SELECT *, row_number() OVER down AS place, sum(turnover) OVER down AS reached, sum(turnover) OVER () AS total
  FROM earning
  WINDOW down AS (ORDER BY turnover DESC, shop_id)
)
SELECT shop_id, place, turnover, reached / total AS cumulative_share,
  CASE WHEN (reached - turnover) * 100 < total * 80 THEN 'A'
       WHEN (reached - turnover) * 100 < total * 95 THEN 'B' ELSE 'C' END AS tier
FROM ranked
