-- uses: latest_stock
SELECT latest_stock.*, reorder_point, inventory_level <= reorder_point AS needs_reorder
FROM latest_stock LEFT JOIN products USING (product_id)
