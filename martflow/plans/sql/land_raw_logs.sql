SELECT log_id, CAST(timezone('UTC', arrived_at) AS DATE) AS dt, value FROM log_lines
