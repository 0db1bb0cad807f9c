WITH ranked AS (SELECT *, rank() OVER (PARTITION BY period, service ORDER BY value DESC) AS rank FROM valued_facts)
SELECT r.period, r.service, r.entity, r.rank, before.rank AS previous_rank, before.rank - r.rank AS places_gained
FROM ranked r
LEFT JOIN ranked before ON before.service = r.service AND before.entity = r.entity AND before.month_no = r.month_no - 1
