SELECT make_date(life.month_no // 12, life.month_no % 12 + 1, 1) AS period, life.service, life.entity, f.value,
       (life.month_no - f.month_no)::INT AS months_stale
FROM (SELECT service, entity, unnest(generate_series(min(month_no), max(month_no))) AS month_no FROM valued_facts
    GROUP BY service, entity) life
ASOF JOIN valued_facts f ON life.service = f.service AND life.entity = f.entity AND life.month_no >= f.month_no
