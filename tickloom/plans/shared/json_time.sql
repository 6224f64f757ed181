{{read_time (doc ->> '$.$1')}}
