SELECT raw.* REPLACE (codes.payment_type AS payment_type), vendor, ratecode
FROM raw_trips AS raw JOIN (${decode_trip_codes}) AS codes
    ON raw.vendorid IS NOT DISTINCT FROM codes.vendorid
    AND raw.ratecodeid IS NOT DISTINCT FROM codes.ratecodeid
    AND raw.payment_type IS NOT DISTINCT FROM codes.payment_code
