SELECT *, ${time_range} AS time_range FROM (${hour_of_day})
