symbol || strftime(ts, '%Y%m%d%H%M%S')
