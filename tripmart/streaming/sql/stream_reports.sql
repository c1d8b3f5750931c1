${materialize_reports}
