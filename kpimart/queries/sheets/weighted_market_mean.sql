SELECT period, service, count(*) AS operators, sum(weight.value) AS requests, avg(rate.value) AS plain_mean,
       sum(rate.value * weight.value) / sum(weight.value) AS weighted_mean
FROM figures rate JOIN figures weight USING (period, service, entity)
WHERE rate.is_target AND rate.value BETWEEN 0 AND 100 AND weight.metric = 'Pedidos Recebidos' AND weight.value > 0
GROUP BY period, service
