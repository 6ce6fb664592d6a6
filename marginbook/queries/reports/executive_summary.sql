-- uses: overall_profitability, top_performer, biggest_concern, most_productive_department
-- uses: success_rate, financial_highlights
SELECT o.* EXCLUDE (project_count),
       t.project_code AS top_code, t.project_name AS top_name, t.profit AS top_profit, t.margin AS top_margin,
       c.project_code AS concern_code, c.project_name AS concern_name,
       c.loss AS concern_loss, c.margin AS concern_margin,
       d.department AS most_productive_department, s.success_rate, h.*
FROM overall_profitability o
POSITIONAL JOIN top_performer t
POSITIONAL JOIN biggest_concern c
POSITIONAL JOIN most_productive_department d
POSITIONAL JOIN success_rate s
POSITIONAL JOIN financial_highlights h
