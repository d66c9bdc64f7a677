-- Monthly Corwin-Schultz spread per security from consecutive days' highs and lows.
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
), hl AS (
  SELECT security_id, trade_date, greatest(high, low) AS h, least(high, low) AS l FROM px WHERE high > 0 AND low > 0
), pairs AS (
  SELECT security_id, trade_date, h, l,
    LAG(h) OVER (PARTITION BY security_id ORDER BY trade_date) AS h0,
    LAG(l) OVER (PARTITION BY security_id ORDER BY trade_date) AS l0
  FROM hl
), est AS (
  SELECT security_id, last_day(trade_date) AS month,
    pow(ln(h / l), 2) + pow(ln(h0 / l0), 2) AS beta, pow(ln(greatest(h, h0) / least(l, l0)), 2) AS gamma
  FROM pairs WHERE h0 IS NOT NULL
), a AS (
  SELECT security_id, month,
    (sqrt(2 * beta) - sqrt(beta)) / (3 - 2 * sqrt(2)) - sqrt(gamma / (3 - 2 * sqrt(2))) AS alpha FROM est
)
SELECT security_id, month, avg(greatest(2 * (exp(alpha) - 1) / (1 + exp(alpha)), 0)) AS spread, count(*)::INTEGER AS n_pairs
FROM a GROUP BY ALL
