SELECT period, service, entity, r.value AS rate, asked.value AS received, done.value AS answered,
       100 * done.value / asked.value AS implied_rate
FROM figures r JOIN figures asked USING (period, service, entity) JOIN figures done USING (period, service, entity)
WHERE r.is_target AND asked.metric = 'Pedidos Recebidos' AND done.metric = 'Pedidos Respondidos no Prazo'
  AND asked.value > 0 AND round(abs(r.value - implied_rate), 6) > 0.5
