SELECT * FROM {{respondents_with_roster}}
