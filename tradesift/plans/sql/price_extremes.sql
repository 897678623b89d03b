SELECT extreme, line, price FROM {{yearly_extremes}} WHERE year = 2016
