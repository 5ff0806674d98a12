SELECT feed, run_date,
    count(*) FILTER (make_timestamp(epoch_us(fetched_at))::DATE <= run_date) AS first_rows,
    count(fetched_at) AS final_rows,
    final_rows > first_rows AS replaced
FROM (SELECT DISTINCT feed, run_date FROM calls) LEFT JOIN landed USING (feed, run_date)
GROUP BY feed, run_date
