-- uses: gs_register_scan
SELECT coalesce(avg(if(status = 'Success', 100, 0)), 0) AS success_rate FROM gs_register_scan WHERE status <> 'Unknown'
