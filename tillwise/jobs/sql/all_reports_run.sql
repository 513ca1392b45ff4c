WITH turnover_report AS (
  WITH totals AS (
    SELECT shop_id, per_pay * count(*) AS turnover, count(DISTINCT time_stamp::DATE) AS pay_days
    FROM user_pay JOIN shop_info USING (shop_id)
    GROUP BY shop_id, per_pay
    HAVING count(time_stamp) > 0
  ), averages AS (
    -- Whole hundredths, with halves away from zero.
    SELECT *, sign(turnover) * ((abs(turnover)::HUGEINT * 200 + pay_days) // (2 * pay_days)) / 100 AS per_day
    FROM totals
  )
  SELECT shop_id, turnover AS totalpays, pay_days AS transdayperyear, per_day AS avgpays
  FROM averages
  ORDER BY per_day DESC NULLS LAST, shop_id
  LIMIT 10
), popularity_report AS (
  WITH shops AS (
    SELECT *,
      CASE WHEN regexp_full_match(trim(city_code, ' '), '[0-9]{1,9}')
           THEN CAST(trim(city_code, ' ') AS INTEGER) END AS city_number
    FROM shop_info
  ), spend AS (
    SELECT shop_id,
      CAST(sum(sent) AS BIGINT) AS payments,
      count(user_id) AS payers,
      CAST(per_pay * sum(sent) AS DOUBLE) / nullif(count(user_id), 0) AS avg_spend,
      max(per_pay * own) AS max_spend
    FROM (SELECT shop_id, user_id, count(*) AS sent, count(user_id) AS own FROM user_pay GROUP BY ALL)
    JOIN shop_info USING (shop_id)
    GROUP BY shop_id, per_pay
  ), indexed AS (
    -- Going through text rounds the number as it is written, not its binary value.
    SELECT *,
      0.7::DOUBLE * (score / 5) + 0.3::DOUBLE * (avg_spend / nullif(max_spend, 0)) AS unrounded,
      round(unrounded::VARCHAR::DECIMAL(38, 24), 2)::DOUBLE AS popularity
    FROM spend JOIN shops USING (shop_id)
  )
  SELECT shop_id, city_name, cate_3_name AS foodname, popularity AS popinex
  FROM indexed
  WHERE cate_3_code = 1 AND city_number IN (10, 20, 21, 755)
  ORDER BY popularity DESC NULLS LAST, shop_id
  LIMIT 5
), retention_report AS (
  WITH leaders AS (
    SELECT shop_id, per_pay * payments AS turnover, view_days, per_pay * payments / view_days AS per_view_day
    FROM shop_info
    JOIN (SELECT shop_id, count(*) AS payments FROM user_pay GROUP BY ALL) USING (shop_id)
    JOIN (SELECT shop_id, count(DISTINCT time_stamp::DATE) AS view_days FROM user_view GROUP BY ALL) USING (shop_id)
    WHERE view_days > 0
    ORDER BY per_view_day DESC NULLS LAST, shop_id
    LIMIT 3
  ), daily AS (
    SELECT shop_id, time_stamp::DATE AS pay_date, count(*) AS payments
    FROM user_pay JOIN leaders USING (shop_id)
    WHERE date_trunc('month', time_stamp)::DATE = DATE '2016-10-01'
    GROUP BY ALL
  )
  SELECT shop_id AS shopid, daily.pay_date AS watchtime, daily.payments AS watchusers,
    ((daily.payments / base.payments) * 100)::VARCHAR || '%' AS retentionrate
  FROM daily JOIN daily base USING (shop_id)
  WHERE base.pay_date = DATE '2016-10-01'
), calendar_report AS (
  WITH seen AS (
    SELECT shop_id, time_stamp AS t FROM user_view JOIN shop_info USING (shop_id)
  ), labelled AS (
    SELECT 'month' AS grain, shop_id, year(t) || '-' || month(t) AS label FROM seen
    UNION ALL
    SELECT 'week', shop_id, year(t) || '-' || week(t) FROM seen
    UNION ALL
    SELECT 'day', shop_id, month(t) || '-' || day(t) FROM seen
  )
  SELECT grain, shop_id, count(*) AS viewcounts, coalesce(label, '') AS day FROM labelled GROUP BY ALL
), profile_report AS (
  WITH chosen AS (
    SELECT shop_id FROM user_view JOIN shop_info USING (shop_id)
    GROUP BY shop_id ORDER BY count(*) DESC, shop_id LIMIT 50
  )
  SELECT shop_id, count(*) AS paycounts, count(DISTINCT user_id) AS paypersons,
    cate_3_name, city_name, per_pay, score,
    per_pay * count(*) / nullif(count(DISTINCT user_id), 0) AS avgpay
  FROM chosen JOIN shop_info USING (shop_id) JOIN user_pay USING (shop_id)
  GROUP BY shop_id, cate_3_name, city_name, per_pay, score
), published AS (
  SELECT 'top10avgpay' AS table_name, shop_id, totalpays AS amount FROM turnover_report
  UNION ALL SELECT 'topPopFood', shop_id, round(popinex * 100)::BIGINT FROM popularity_report
  UNION ALL SELECT 'retentionRate', shopid, watchusers FROM retention_report
  UNION ALL SELECT grain || '_view', shop_id, viewcounts FROM calendar_report
  UNION ALL SELECT 'top50views', shop_id, paycounts FROM profile_report
)
SELECT table_name, count(shop_id) AS row_count, count(DISTINCT shop_id) AS shops,
  min(shop_id) AS min_shop_id, max(shop_id) AS max_shop_id, coalesce(sum(amount), 0)::BIGINT AS control_total
FROM unnest([
  'top10avgpay', 'topPopFood', 'retentionRate', 'month_view', 'week_view', 'day_view', 'top50views'
]) AS expected(table_name)
LEFT JOIN published USING (table_name)
GROUP BY table_name
