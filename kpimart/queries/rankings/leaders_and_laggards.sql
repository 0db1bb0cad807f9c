SELECT period, service, side,
       row_number() OVER (
           PARTITION BY period, service, side ORDER BY if(side = 'top', -value, value), entity
       )::INT AS place,
       entity, value
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM valued_facts)
QUALIFY place <= 10
