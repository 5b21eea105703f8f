-- uses: weekly_rollup
SELECT week, avg_inventory, avg_inventory - overall_avg_inventory AS above_mean FROM weekly_rollup
