-- uses: played_sides
SELECT
    team_id,
    len(results) AS played,
    list_max([len(run) FOR run IN regexp_split_to_array(results, '[DL]')]) AS longest_win,
    list_max([len(run) FOR run IN regexp_split_to_array(results, 'L')]) AS longest_unbeaten,
    list_max([len(run) FOR run IN regexp_split_to_array(results, '[WD]')]) AS longest_loss,
    MAP {'W': 'WIN', 'D': 'DRAW', 'L': 'LOSS'}[results[-1]] AS current_result,
    len(results) - len(rtrim(results, results[-1])) AS current_length
FROM (
    SELECT team_id, string_agg(match_result[1], '' ORDER BY match_at_utc, match_id, match_location) AS results
    FROM played_sides
    GROUP BY team_id
)
