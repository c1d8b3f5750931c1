WITH loose AS (SELECT * FROM early_trips), delivered AS (${typed_early_trips})
${narrowed_trips}
