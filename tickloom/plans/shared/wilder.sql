if(len($1) >= 14, list_reduce([list_avg($1[:14])] || $1[15:], lambda mean, x: (13 * mean + x) / 14), NULL)
