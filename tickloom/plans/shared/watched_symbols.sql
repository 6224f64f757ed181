SELECT DISTINCT {{tidy symbol}} AS symbol FROM watchlists WHERE {{tidy symbol}} <> ''
