"""Reference SQL (DuckDB dialect) for jobs that read the rebuilt table: deliveries and the dashboard tables."""

from loadwright.plans.report_sql import REBUILT

_LINES = f"{REBUILT}, lines AS (SELECT *, lower(rtrim(Account, ' ')) AS store FROM rebuilt)"

SHORT_SHIPMENTS = f"""WITH {_LINES}
SELECT l.Record, l.store, l.Product, l.ShipDate, CAST(l.Ordered AS INTEGER) - l.Shipped AS short,
       min(d.ShipDate) AS next_received, CAST(min(d.ShipDate) - l.ShipDate AS INTEGER) AS days_waited
FROM lines l LEFT JOIN lines d ON d.store = l.store AND d.Product = l.Product AND d.ShipDate > l.ShipDate AND d.Shipped > 0
WHERE l.Ordered > l.Shipped AND l.Shipped >= 0 AND l.store IS NOT NULL AND l.Product IS NOT NULL AND l.ShipDate IS NOT NULL
GROUP BY l.Record, l.store, l.Product, l.ShipDate, l.Ordered, l.Shipped"""

DOUBLE_INVOICED_SHIPMENTS = f"""WITH {_LINES},
numbered AS (SELECT *, CASE WHEN regexp_full_match(Invoice, '[0-9]+') THEN coalesce(nullif(ltrim(Invoice, '0'), ''), '0')
                            ELSE Invoice END AS number FROM lines)
SELECT store, Product, ShipDate, Shipped, UnitPrice, list(DISTINCT number ORDER BY number) AS invoices
FROM numbered
WHERE store IS NOT NULL AND Product IS NOT NULL AND ShipDate IS NOT NULL AND UnitPrice IS NOT NULL AND number IS NOT NULL AND Shipped > 0
GROUP BY ALL HAVING count(DISTINCT number) >= 2"""

DASHBOARD_TABLES = f"""WITH {_LINES},
described AS (SELECT Product, Description FROM lines WHERE Product IS NOT NULL AND Description IS NOT NULL GROUP BY Product, Description
              QUALIFY row_number() OVER (PARTITION BY Product ORDER BY count(*) DESC, Description) = 1)
SELECT Record, Invoice, ShipDate, dense_rank() OVER (ORDER BY store NULLS FIRST) AS store_id, store,
       dense_rank() OVER (ORDER BY l.Product NULLS FIRST) AS product_id, l.Product AS product, d.Description AS description,
       Ordered, Shipped, UnitPrice, UnitCost, ExtPrice, ExtCost
FROM lines l LEFT JOIN described d ON d.Product = l.Product"""
