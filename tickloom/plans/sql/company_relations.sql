-- Each company's shareholders, and the companies that it holds.
-- uses: current_stakes
SELECT symbol AS company, * EXCLUDE (seq), 'shareholders' AS kind FROM current_stakes
UNION ALL
SELECT holder, * EXCLUDE (seq), if(share_own_percent > 50, 'subsidiaries', 'affiliates')
FROM current_stakes
WHERE holder_type = 'company' AND share_own_percent IS NOT NULL
