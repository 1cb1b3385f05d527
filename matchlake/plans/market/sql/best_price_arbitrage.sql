-- uses: sportsbook_closing_quotes
SELECT
    odds_event_id,
    count(*) AS sportsbooks,
    max(quote.home_price) AS home_price,
    first(sportsbook_id ORDER BY quote.home_price DESC, sportsbook_id) AS home_book,
    max(quote.away_price) AS away_price,
    first(sportsbook_id ORDER BY quote.away_price DESC, sportsbook_id) AS away_book,
    max(quote.draw_price) AS draw_price,
    first(sportsbook_id ORDER BY quote.draw_price DESC, sportsbook_id) AS draw_book,
    arg_max(home_implied_prob, quote.home_price)
        + arg_max(away_implied_prob, quote.away_price)
        + arg_max(draw_implied_prob, quote.draw_price) AS best_overround,
    round(best_overround, 9) < 1 AS is_arbitrage
FROM sportsbook_closing_quotes AS quote
GROUP BY odds_event_id
