SELECT symbol, ts::DATE AS quote_date,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       sum(volume)::DECIMAL(38, 0) AS volume, count(*) AS bars,
       sum(close::DOUBLE * volume) FILTER (close > 0 AND volume > 0)
           / sum(volume) FILTER (close > 0 AND volume > 0) AS vwap
FROM quotes
GROUP BY 1, 2
