-- Current stored daily totals: the highest version per (day, code); whole-row repeats count once.
SELECT DISTINCT t.day, t.code, t.version, t.sum_trade_volume, t.sum_trade_amount, t.trade_count, t.written_at
FROM daily_totals t
JOIN (SELECT day, code, max(version) AS version FROM daily_totals GROUP BY day, code) m
  ON t.day = m.day AND t.code = m.code AND t.version = m.version
