-- uses: category_summary
SELECT category, revenue_whole FROM category_summary
