-- Where each tier starts, and its size.
WITH standings AS $customer_tier_standings
SELECT
    tier AS tier_rank,
    (SELECT any_value(cuts) FROM standings)[place]::DOUBLE AS lower_cut,
    (SELECT count(*) FROM standings WHERE standings.tier_rank = tier) AS customers
FROM (VALUES ('platinum', 3), ('gold', 2), ('silver', 1), ('bronze', NULL), ('did_not_purchase', NULL)) AS tiers(tier, place)
