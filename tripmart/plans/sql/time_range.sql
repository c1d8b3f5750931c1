format('{} - {}', hour(pickup_datetime) // 2 * 2, hour(pickup_datetime) // 2 * 2 + 2)
