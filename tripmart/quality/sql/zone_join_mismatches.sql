WITH triples AS (
    SELECT
        *,
        lower(trim(nfc_normalize(borough), ' ')) AS plain_borough,
        lower(trim(nfc_normalize(zone), ' ')) AS plain_zone
    FROM (
        SELECT 'lookup' AS side, location_id, borough, zone FROM (${clean_zones})
        UNION SELECT 'geometry', location_id, borough, zone FROM (${clean_zone_geometry})
    )
)
SELECT
    own.side, own.location_id, own.borough, own.zone,
    CASE
        WHEN count(other.side) = 0 THEN 'no_partner'
        WHEN bool_or(own.plain_borough = other.plain_borough AND own.plain_zone = other.plain_zone) THEN 'spelling'
        ELSE 'other_name'
    END AS reason
FROM triples AS own LEFT JOIN triples AS other ON own.location_id = other.location_id AND own.side <> other.side
GROUP BY own.side, own.location_id, own.borough, own.zone
HAVING bool_or(own.borough = other.borough AND own.zone = other.zone) IS NOT TRUE
