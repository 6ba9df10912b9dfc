WITH participants AS (
    SELECT * FROM raw_campaign_contacts
    WHERE sent_at IS NOT NULL AND arm IN ('offer', 'control')
    QUALIFY row_number() OVER (PARTITION BY campaign, customer_unique_id ORDER BY sent_at, contact_id) = 1
), responses AS (
    SELECT campaign, arm = 'offer' AS offered, count(order_id) > 0 AS bought, coalesce(sum(price), 0)::DOUBLE AS spend
    FROM participants AS p
    LEFT JOIN customer_sales AS s
        ON s.customer_unique_id = p.customer_unique_id
        AND purchased_at >= sent_at AND purchased_at < sent_at + INTERVAL 60 DAY
    GROUP BY campaign, p.customer_unique_id, arm
)
SELECT campaign,
       count(*) FILTER (offered) AS offer_people,
       count(*) FILTER (NOT offered) AS control_people,
       count(*) FILTER (offered AND bought) AS offer_buyers,
       count(*) FILTER (NOT offered AND bought) AS control_buyers,
       avg(spend) FILTER (offered) AS offer_spend,
       avg(spend) FILTER (NOT offered) AS control_spend,
       offer_spend - control_spend AS lift,
       sqrt(var_samp(spend) FILTER (offered) / offer_people + var_samp(spend) FILTER (NOT offered) / control_people)
           AS lift_std_error
FROM responses
GROUP BY campaign
