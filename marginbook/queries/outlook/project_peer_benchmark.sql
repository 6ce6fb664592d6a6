-- uses: project_financials
WITH measured AS (
    SELECT project_type, source_file, row_no, project_code, total_hours, contract_price, profit_margin, efficiency_score
    FROM project_financials
    WHERE contract_price > 0 AND purchase_cost > 0 AND round(total_hours, 6) > 0
), nearest AS (
    SELECT own.project_type, own.source_file, own.row_no, peer.contract_price, peer.profit_margin, peer.efficiency_score,
           round(abs(round(own.total_hours, 6) - round(peer.total_hours, 6)), 6) AS distance
    FROM measured own JOIN measured peer ON own.project_type = peer.project_type AND own.project_code <> peer.project_code
    QUALIFY row_number() OVER (
        PARTITION BY own.project_type, own.source_file, own.row_no ORDER BY distance, peer.source_file, peer.row_no
    ) <= 20
)
SELECT measured.*, coalesce(peers, 0) AS peers, peer_distance, peer_price, peer_margin, peer_efficiency,
       (efficiency_score - peer_efficiency) * total_hours AS profit_gap
FROM measured LEFT JOIN (
    SELECT project_type, source_file, row_no, count(*) AS peers, max(distance) AS peer_distance,
           median(contract_price) AS peer_price, median(profit_margin) AS peer_margin,
           median(efficiency_score) AS peer_efficiency
    FROM nearest GROUP BY ALL
) USING (project_type, source_file, row_no)
