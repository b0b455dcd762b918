WITH
-- include: shared/lines.sql
SELECT feed, periodo, count(*) AS lines,
       list_sort(list(hours))[(count(*) + 1) // 2] AS median_hours,
       list_sort(list(hours))[(95 * count(*) + 99) // 100] AS p95_hours, max(hours) AS max_hours,
       count(*) FILTER (NOT starts_with(strftime(data, '%Y%m%d'), periodo)) AS outside_period
FROM (SELECT *, epoch(recebido_em - data) / 3600 AS hours FROM typed WHERE data IS NOT NULL)
GROUP BY feed, periodo
