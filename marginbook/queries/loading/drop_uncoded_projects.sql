-- uses: conform_register
SELECT * FROM conform_register WHERE project_code IS NOT NULL
