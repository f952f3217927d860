WITH sold AS (
    SELECT restaurant_key, order_key, product_key,
           count(*) OVER (PARTITION BY restaurant_key, product_key) AS product_orders,
           count(DISTINCT order_key) OVER (PARTITION BY restaurant_key) AS restaurant_orders
    FROM closed_lines WHERE quantity > 0)
SELECT *, pair_orders::DOUBLE * restaurant_orders / (product_orders::DOUBLE * other_product_orders) AS lift
FROM (SELECT one.restaurant_key, one.product_key, other.product_key AS other_product_key, count(*) AS pair_orders,
             one.product_orders, other.product_orders AS other_product_orders, one.restaurant_orders
      FROM sold AS one JOIN sold AS other ON one.order_key = other.order_key AND one.product_key < other.product_key
      GROUP BY ALL)
