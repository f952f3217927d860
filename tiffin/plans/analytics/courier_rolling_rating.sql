SELECT courier_key, work_date, day_deliveries, window_deliveries, rate_sum / window_deliveries AS window_rate, tier
FROM (SELECT DISTINCT courier_key, order_ts::DATE AS work_date,
             count(*) OVER (PARTITION BY courier_key, order_ts::DATE) AS day_deliveries,
             count(*) OVER recent AS window_deliveries, (sum(rate) OVER recent)::BIGINT AS rate_sum
      FROM known_deliveries
      WINDOW recent AS (PARTITION BY courier_key ORDER BY order_ts::DATE RANGE INTERVAL 29 DAYS PRECEDING))
JOIN pay_tiers ON coalesce(rate_sum >= from_rating * window_deliveries, true)
              AND coalesce(rate_sum < below_rating * window_deliveries, true)
