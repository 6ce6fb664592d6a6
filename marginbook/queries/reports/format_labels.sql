-- uses: gs_register_scan
SELECT status, format('{} PROJECTS ({} projects)', upper(status), count(*)) AS heading
FROM gs_register_scan
GROUP BY status
