-- uses: gs_register_scan
SELECT avg(if(status = 'Fail', 100, 0)) AS failure_rate FROM gs_register_scan
