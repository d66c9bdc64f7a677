-- Daily simple returns and capitalisation from the current price table.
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
)
SELECT security_id, trade_date, price, ret, cap FROM dly
