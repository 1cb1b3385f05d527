-- uses: match_vs_odds_strict
SELECT
    *,
    home_implied_prob + away_implied_prob + draw_implied_prob AS overround,
    MAP {
        'HOME_WIN': home_implied_prob / overround,
        'AWAY_WIN': away_implied_prob / overround,
        'DRAW': draw_implied_prob / overround
    } AS fair
FROM match_vs_odds_strict
WHERE has_complete_odds
