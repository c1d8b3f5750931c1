${upsert_fact_trips}
