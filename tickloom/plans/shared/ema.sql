if(len(closes) >= $1, list_reduce(closes, lambda mean, x: mean + (x - mean) * (2 / ($1 + 1))), NULL)
