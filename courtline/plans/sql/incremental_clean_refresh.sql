-- Same rows as the clean team table built from the whole feed.
{{clean_team_games}}
