-- uses: completeness_split
SELECT project_type, avg(purchase_cost / contract_price) AS cost_ratio
FROM completeness_split
WHERE is_complete
GROUP BY project_type
