SELECT make_timestamp(epoch_us(updated_at))::DATE AS update_day, discharge_year, count(*) AS updates,
    count(*) FILTER (withdrawn) AS withdrawals, count(*) FILTER (delay > 24 * 3600) AS late_updates,
    floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT *, (epoch_us(received_at) - epoch_us(updated_at)) / 1e6 AS delay FROM discharge_updates)
GROUP BY ALL
