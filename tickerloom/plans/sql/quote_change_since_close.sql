SELECT quotes.symbol, ts, quotes.close, trade_date AS prev_date, bars.close AS prev_close,
       (quotes.close - bars.close)::DOUBLE / bars.close::DOUBLE AS price_change
FROM quotes
ASOF LEFT JOIN (FROM daily_bars WHERE close > 0) AS bars
    ON quotes.symbol = bars.symbol AND ts::DATE > trade_date
