-- Every unwatched ranked film for every customer, once, with the rules it meets.
SELECT customer_id, film_id, film_performance_weighted_avg_rank, max(COLUMNS('_match')) FROM $all_offers GROUP BY ALL
