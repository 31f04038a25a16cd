-- The results whose race and circuit are listed.
-- uses: listed_entries
SELECT *, CASE WHEN contains(circuit_name, 'Street') THEN 'street' ELSE 'other' END AS track_type
FROM listed_entries
WHERE circuitId IN (SELECT circuitId FROM circuits)
