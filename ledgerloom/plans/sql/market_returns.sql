-- Equal- and value-weighted market returns per day and month, weights lagged one period.
WITH px AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY security_id, trade_date
      ORDER BY loaded_at DESC, (close IS NOT NULL) DESC, close DESC NULLS LAST) AS rn
    FROM daily_prices) WHERE rn = 1
), dly AS (
  SELECT security_id, trade_date, abs(close) AS price, abs(close) * shares_out AS cap,
    abs(close) / NULLIF(LAG(abs(close)) OVER (PARTITION BY security_id ORDER BY trade_date), 0) - 1 AS ret
  FROM px
), mly AS (
  SELECT security_id, last_day(trade_date) AS month,
    CASE WHEN count(ret) > 0 THEN product(1 + ret) - 1 END AS ret, count(*)::INTEGER AS n_days,
    max_by(price, CASE WHEN price IS NOT NULL THEN trade_date END) AS price,
    max_by(cap, CASE WHEN price IS NOT NULL THEN trade_date END) AS cap
  FROM dly GROUP BY ALL
), dw AS (
  SELECT trade_date AS period, ret, LAG(cap) OVER (PARTITION BY security_id ORDER BY trade_date) AS w FROM dly
), mw AS (
  SELECT month AS period, ret, LAG(cap) OVER (PARTITION BY security_id ORDER BY month) AS w FROM mly
), both_ AS (
  SELECT 'daily' AS freq, * FROM dw UNION ALL SELECT 'monthly' AS freq, * FROM mw
)
SELECT freq, period, avg(ret) AS ew,
  sum(w * ret) FILTER (WHERE ret IS NOT NULL AND w > 0) / sum(w) FILTER (WHERE ret IS NOT NULL AND w > 0) AS vw,
  count(ret) AS n
FROM both_ GROUP BY freq, period
