-- Milliseconds from opportunity creation to its latest quote's creation.
WITH a AS (
    SELECT opp_id, max(quote_created_ts) AS latest, min(opp_created_ts) AS created
    FROM milestones WHERE opp_id IS NOT NULL GROUP BY opp_id
)
SELECT opp_id, CAST(trunc((epoch_us(latest) - epoch_us(created)) / 1000.0) AS BIGINT) AS millis
FROM a WHERE latest IS NOT NULL AND created IS NOT NULL
