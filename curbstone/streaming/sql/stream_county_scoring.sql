WITH
arrivals AS (
    SELECT * FROM deliveries
    WHERE day_of_week IS NOT NULL AND violation_hour IS NOT NULL AND issuer_precinct IS NOT NULL
        AND issuing_agency IS NOT NULL AND violation_code IS NOT NULL
),
amounts AS (
    SELECT
        delivery_id,
        unnest(['day_of_week=' || day_of_week, 'issuing_agency=' || issuing_agency,
                'violation_hour', 'issuer_precinct', 'violation_code']) AS feature,
        unnest([1, 1, violation_hour, greatest(issuer_precinct, 0), greatest(violation_code, 0)]) AS amount
    FROM arrivals
),
predictions AS (
    SELECT delivery_id, county AS predicted_county
    FROM amounts JOIN bayes USING (feature) JOIN targets USING (county)
    GROUP BY delivery_id, county, target, log_prior
    QUALIFY row_number() OVER (
        PARTITION BY delivery_id ORDER BY log_prior + sum(amount * log_weight ORDER BY feature) DESC, target
    ) = 1
)
SELECT delivery_id, summons_number, county, predicted_county
FROM arrivals LEFT JOIN predictions USING (delivery_id)
