SELECT * EXCLUDE (reason) FROM ({{judged_hits}}) WHERE reason IS NULL
