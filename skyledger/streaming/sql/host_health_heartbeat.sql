SELECT
    host, timezone('UTC', s.sampled_at) AS sampled_at, cpu_percent, memory_percent, disk_percent,
    if(found = '', 'healthy', 'warning') AS status, if(found = '', 'none', found) AS issues
FROM (
    SELECT *, concat_ws(', ',
        if(cpu_percent >= 85, printf('High CPU: %.1f%%', cpu_percent), NULL),
        if(memory_percent >= 85, printf('High memory: %.1f%%', memory_percent), NULL),
        if(disk_percent >= 85, printf('High disk: %.1f%%', disk_percent), NULL)) AS found
    FROM host_samples) s
