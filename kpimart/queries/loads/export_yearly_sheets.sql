SELECT service, year, entity,
       max(value) FILTER (month = 1) AS m01, max(value) FILTER (month = 2) AS m02,
       max(value) FILTER (month = 3) AS m03, max(value) FILTER (month = 4) AS m04,
       max(value) FILTER (month = 5) AS m05, max(value) FILTER (month = 6) AS m06,
       max(value) FILTER (month = 7) AS m07, max(value) FILTER (month = 8) AS m08,
       max(value) FILTER (month = 9) AS m09, max(value) FILTER (month = 10) AS m10,
       max(value) FILTER (month = 11) AS m11, max(value) FILTER (month = 12) AS m12
FROM facts
GROUP BY service, year, entity
