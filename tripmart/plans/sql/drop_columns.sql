SELECT * EXCLUDE (store_and_fwd_flag) FROM (${dedup_rows})
