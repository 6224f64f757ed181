replace(strftime($1, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '')
