-- The encoded features of each order that has lines.
WITH facts AS (
    SELECT order_id, freight, ship_via, ship_country, shipped_date - order_date AS known_days, count(*) AS no_of_products,
           coalesce(sum(unit_price * quantity) FILTER (isfinite(unit_price * quantity)), 0) AS total_price
    FROM freight_orders JOIN freight_lines USING (order_id) GROUP BY ALL
), learned AS (
    SELECT trunc(avg(known_days)) AS usual_days,
           list_sort(list_distinct(list(ship_via))) AS shippers, list_sort(list_distinct(list(ship_country))) AS countries
    FROM facts
)
SELECT order_id, freight, no_of_products, total_price, coalesce(known_days, usual_days)::INTEGER AS shipping_days,
       [(level IS NOT DISTINCT FROM ship_via)::INTEGER FOR level IN shippers]
       || [(level IS NOT DISTINCT FROM ship_country)::INTEGER FOR level IN countries] AS indicators
FROM facts, learned
