WITH lines AS (
    SELECT l.*, o_orderkey, o_orderdate,
           count(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS copies,
           count(*) OVER (PARTITION BY l_orderkey) AS order_lines
    FROM lineitem l LEFT JOIN orders ON o_orderkey = l_orderkey
),
offending(rule_name, order_key) AS (
    SELECT 'pk_lineitem', l_orderkey FROM lines WHERE l_linenumber IS NULL OR copies > 1
    UNION ALL SELECT 'fk_lineitem_order', l_orderkey FROM lines WHERE o_orderkey IS NULL
    UNION ALL SELECT 'line_quota', l_orderkey FROM lines WHERE order_lines > 7
    UNION ALL SELECT 'shipped_before_ordered', l_orderkey FROM lines WHERE l_shipdate < o_orderdate
    UNION ALL
    SELECT 'fk_orders_customer', o_orderkey
    FROM orders ANTI JOIN customer ON c_custkey = o_custkey
    WHERE o_custkey IS NOT NULL
)
SELECT rule_name, order_key, count(*) AS row_count FROM offending GROUP BY ALL
