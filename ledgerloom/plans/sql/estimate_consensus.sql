WITH links AS (
  SELECT e.estimate_id, min(s.security_id) AS security_id
  FROM estimates e JOIN securities s ON e.cusip = substr(s.cusip, 1, 8)
    AND e.announce_date >= s.valid_from AND (s.valid_to IS NULL OR e.announce_date <= s.valid_to)
  GROUP BY e.estimate_id HAVING count(DISTINCT s.security_id) = 1
), linked AS (
  SELECT l.security_id, e.* FROM estimates e JOIN links l USING (estimate_id) WHERE e.value IS NOT NULL
), targets AS (
  SELECT security_id, measure, fiscal_period, period_end, min(announce_date) AS first_date FROM linked GROUP BY ALL
), months AS (
  SELECT security_id, measure, fiscal_period, period_end,
    unnest(generate_series(date_trunc('month', first_date), date_trunc('month', period_end), INTERVAL 1 MONTH)) AS first_day
  FROM targets
), ranked AS (
  SELECT m.*, l.value, row_number() OVER (
    PARTITION BY m.security_id, m.measure, m.fiscal_period, m.period_end, m.first_day, l.analyst_id
    ORDER BY l.announce_date DESC, l.estimate_id DESC) AS n
  FROM months m JOIN linked l USING (security_id, measure, fiscal_period, period_end)
  WHERE l.announce_date <= last_day(CAST(m.first_day AS DATE))
), monthly AS (
  SELECT security_id, measure, fiscal_period, period_end, last_day(CAST(first_day AS DATE)) AS month,
    CAST(count(*) AS INTEGER) AS n_analysts, avg(value) AS mean, median(value) AS median, min(value) AS low, max(value) AS high,
    stddev_samp(value) AS dispersion
  FROM ranked WHERE n = 1 GROUP BY ALL
)
SELECT *, round(mean - lag(mean) OVER (PARTITION BY security_id, measure, fiscal_period, period_end ORDER BY month), 12) + 0.0 AS revision
FROM monthly
