-- The listed symbol behind each futures alias.
SELECT contract_alias AS symbol, min(symbol) AS listed_symbol FROM listing GROUP BY contract_alias
