regexp_full_match($1, '[A-Z0-9.-]+')
