"""Department store schema: fourteen tables covering stores, products, members and orders."""

from tallyhouse.sources.table import Table, optional, required

REGIONS = Table(
    "regions",
    required("region_id", "bigint"),
    optional("region_name", "string", width=20),
)

STORES = Table(
    "stores",
    required("store_id", "bigint"),
    optional("store_name", "string", width=30),
    optional("region_id", "bigint", parent="regions"),
    optional("opened_date", "date"),
)

MEMBERSHIP_GRADES = Table(
    "membership_grades",
    required("grade_id", "bigint"),
    optional("grade_name", "string", width=20),
    optional("min_amount", "int"),
)

CATEGORIES = Table(
    "categories",
    required("category_id", "bigint"),
    optional("category_name", "string", width=20),
)

BRANDS = Table(
    "brands",
    required("brand_id", "bigint"),
    optional("brand_name", "string", width=30),
    optional("tier", "int"),
)

SUPPLIERS = Table(
    "suppliers",
    required("supplier_id", "bigint"),
    optional("supplier_name", "string", width=30),
    optional("city", "string", width=20),
)

PRODUCTS = Table(
    "products",
    required("product_id", "bigint"),
    optional("product_name", "string", width=40),
    optional("category_id", "bigint", parent="categories"),
    optional("brand_id", "bigint", parent="brands"),
    optional("supplier_id", "bigint", parent="suppliers"),
    optional("price", "int"),
)

INVENTORY = Table(
    "inventory",
    required("inventory_id", "bigint"),
    optional("store_id", "bigint", parent="stores"),
    optional("product_id", "bigint", parent="products"),
    optional("stock_qty", "int"),
)

EMPLOYEES = Table(
    "employees",
    required("employee_id", "bigint"),
    optional("employee_name", "string", width=20),
    optional("store_id", "bigint", parent="stores"),
    optional("role", "string", width=20),
    optional("hire_date", "date"),
    optional("salary", "int"),
)

MEMBERS = Table(
    "members",
    required("member_id", "bigint"),
    optional("member_name", "string", width=20),
    optional("gender", "string", width=1),
    optional("grade_id", "bigint", parent="membership_grades"),
    optional("city", "string", width=20),
    optional("joined_date", "date"),
)

ORDERS = Table(
    "orders",
    required("order_id", "bigint"),
    optional("member_id", "bigint", parent="members"),
    optional("store_id", "bigint", parent="stores"),
    optional("employee_id", "bigint", parent="employees"),
    optional("order_date", "date"),
    optional("total_amount", "int"),
)

ORDER_ITEMS = Table(
    "order_items",
    required("item_id", "bigint"),
    optional("order_id", "bigint", parent="orders"),
    optional("product_id", "bigint", parent="products"),
    optional("quantity", "int"),
    optional("unit_price", "int"),
)

PAYMENTS = Table(
    "payments",
    required("order_id", "bigint", parent="orders"),
    optional("method", "string", width=10),
    optional("amount", "int"),
    optional("paid_date", "date"),
)

REVIEWS = Table(
    "reviews",
    required("review_id", "bigint"),
    optional("product_id", "bigint", parent="products"),
    optional("member_id", "bigint", parent="members"),
    optional("rating", "int"),
    optional("review_date", "date"),
)

TABLES = (
    REGIONS,
    STORES,
    MEMBERSHIP_GRADES,
    CATEGORIES,
    BRANDS,
    SUPPLIERS,
    PRODUCTS,
    INVENTORY,
    EMPLOYEES,
    MEMBERS,
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    REVIEWS,
)
