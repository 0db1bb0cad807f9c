SELECT period, service, entity, metric, value FROM figures
