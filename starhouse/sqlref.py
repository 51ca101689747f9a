"""Reference SQL: each job's result stated in plain SQL over the raw feed tables.

The statements live beside the code they describe (the `*_SQL` constants of
the operator modules). This module only chains the layer statements as common
table expressions, so a statement about gold or a report can be run directly
against the six raw feeds in an independent SQL engine and compared.
"""

from __future__ import annotations

from starhouse.operators import analytics, behaviour, insights, measures, quality, reports, silver, star, tracing
from starhouse.plans import scorecard, warehouse
from starhouse.streaming import sales as streaming_sales

# Layer statements, in dependency order, under the names later statements use.
LAYERS: tuple[tuple[str, str], ...] = (
    *silver.SILVER_SQL.items(),
    *star.STAR_SQL.items(),
    ("report_customers", reports.REPORT_CUSTOMERS_SQL),
    ("report_products", reports.REPORT_PRODUCTS_SQL),
)


def with_layers(body: str) -> str:
    """`body` preceded by every layer statement as a named common table expression."""
    ctes = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in LAYERS)
    body = body.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}\n"
    return f"WITH {ctes}\n{body}\n"


def reference_sql() -> dict[str, str]:
    """Job name -> SQL over the raw feed tables, for every job whose result SQL can state exactly."""
    bodies: dict[str, str] = {
        "silver_customers": "SELECT * FROM silver_customers",
        "silver_products": "SELECT * FROM silver_products",
        "silver_sales": "SELECT * FROM silver_sales",
        "silver_demographics": "SELECT * FROM silver_demographics",
        "silver_locations": "SELECT * FROM silver_locations",
        "silver_categories": "SELECT * FROM silver_categories",
        "dim_customers": "SELECT * FROM dim_customers",
        "dim_products": "SELECT * FROM dim_products",
        "fact_sales": "SELECT * FROM fact_sales",
        "dim_date": "SELECT * FROM dim_date",
        "report_customers": "SELECT * FROM report_customers",
        "report_products": "SELECT * FROM report_products",
    }
    for module in (analytics, behaviour, measures, insights, quality, tracing, scorecard, warehouse, streaming_sales):
        bodies.update(getattr(module, "REFERENCE_SQL", {}))
    return {name: with_layers(body) for name, body in bodies.items()}
