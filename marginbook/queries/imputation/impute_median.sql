-- uses: completeness_split
SELECT project_type, source_file, row_no, project_code,
       if(p.contract_price > 0, p.contract_price,
          coalesce((SELECT median(contract_price) FROM completeness_split WHERE is_complete), 1000000)
       ) AS contract_price,
       if(p.purchase_cost > 0, p.purchase_cost,
          coalesce((SELECT median(purchase_cost) FROM completeness_split WHERE is_complete), 800000)
       ) AS purchase_cost,
       p.contract_price <= 0 AS price_imputed,
       p.purchase_cost <= 0 AS cost_imputed
FROM completeness_split p
