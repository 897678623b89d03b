SELECT * FROM {{yearly_extremes}}
