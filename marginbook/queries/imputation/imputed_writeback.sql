-- uses: completeness_split, impute_median, impute_purchase_cost
WITH donors AS (
    SELECT m.project_code, project_type AS donor_type, source_file AS donor_file, row_no AS donor_row_no,
           contract_price AS price, if(cost_imputed, contract_price * adjusted_ratio, purchase_cost) AS cost
    FROM impute_median m LEFT JOIN impute_purchase_cost USING (project_type, source_file, row_no)
    WHERE price_imputed OR cost_imputed
    QUALIFY row_number() OVER (
        PARTITION BY m.project_code ORDER BY project_type DESC, source_file DESC, row_no DESC
    ) = 1
)
SELECT project_type, source_file, row_no, project_code,
       coalesce(price, contract_price) AS contract_price, coalesce(cost, purchase_cost) AS purchase_cost,
       donor_type, donor_file, donor_row_no, is_complete AND donor_type IS NOT NULL AS overwritten
FROM completeness_split LEFT JOIN donors USING (project_code)
