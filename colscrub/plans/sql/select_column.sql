-- select_column: the raw full_name column, untouched.
SELECT full_name FROM player_rows
