-- uses: listed_suppliers
SELECT supplier_id, obs_id, reliability_score
FROM observations JOIN listed_suppliers USING (supplier_id)
