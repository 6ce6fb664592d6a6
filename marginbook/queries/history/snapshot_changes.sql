-- uses: snapshot_as_of
SELECT project_code,
       CASE WHEN o.snapshot_id IS NULL THEN 'new'
            WHEN o.snapshot_id = n.snapshot_id THEN 'stale'
            WHEN o.status IS DISTINCT FROM n.status OR o.contract_price IS DISTINCT FROM n.contract_price
                 OR o.profit IS DISTINCT FROM n.profit THEN 'changed' END AS change_kind,
       o.status AS old_status, n.status AS new_status,
       o.contract_price AS old_price, n.contract_price AS new_price,
       o.profit AS old_profit, n.profit AS new_profit,
       coalesce(o.profit >= 0 AND n.profit < 0, false) AS turned_to_loss
FROM snapshot_as_of n LEFT JOIN (
    SELECT * FROM project_snapshots
    WHERE report_date <= DATE '2024-08-31'
    QUALIFY row_number() OVER (PARTITION BY project_code ORDER BY report_date DESC, snapshot_id DESC) = 1
) o USING (project_code)
WHERE change_kind IS NOT NULL
