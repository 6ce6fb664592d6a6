-- uses: costed_entries, register_load
SELECT project_type, p.source_file, p.row_no, p.project_code, project_name, contract_price,
       max(received_on) AS last_entry_on, CAST(DATE '2024-09-30' - max(received_on) AS INTEGER) AS idle_days
FROM register_load p
LEFT JOIN costed_entries e ON e.project_code = p.project_code AND received_on <= DATE '2024-09-30'
WHERE status = 'In Progress'
GROUP BY ALL
HAVING idle_days IS NULL OR idle_days >= 60
