SELECT label_type, label, normalised, period, count(*) AS cells FROM cells GROUP BY ALL
