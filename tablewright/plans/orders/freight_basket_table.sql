-- Each order's lines per product, category and supplier.
WITH members AS (
    SELECT order_id, unnest(['product', 'category', 'supplier']) AS dimension,
           unnest([product_id, category_id, supplier_id]) AS member_id
    FROM freight_lines JOIN products USING (product_id)
)
SELECT order_id, dimension, member_id, count(*) AS n_lines, (required_date - order_date)::INTEGER AS req_days, freight
FROM members JOIN freight_orders USING (order_id) WHERE member_id IS NOT NULL GROUP BY ALL
