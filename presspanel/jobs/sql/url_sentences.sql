SELECT * FROM ({sentences}) WHERE regexp_matches(sent, 'https?://[!$-_a-z]')
