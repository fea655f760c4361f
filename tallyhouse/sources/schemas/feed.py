"""Operational feed schema: twelve tables as exported by the marketplace, the store chain and the video service.

Small child tables are nested in their parent as a struct or an array. The source does not validate foreign keys,
categorical values or stored totals. Keys are unique, except that sessions and watch events may have exact duplicates.
"""

from tallyhouse.sources.table import Table, optional, required

CATEGORIES = Table(
    "categories",
    required("category_id", "bigint"),
    optional("parent_id", "bigint", parent="categories"),
    required("depth", "tinyint"),
    required("name", "string"),
    required("sort_order", "int"),
)

PRODUCTS = Table(
    "products",
    required("product_id", "bigint"),
    required("seller_id", "bigint"),
    required("category_id", "bigint", parent="categories"),
    required("product_name", "string"),
    required("brand", "string"),
    required("list_price", "int"),
    required("cost", "int"),
    required("status", "string"),
    required("launched_at", "date"),
)

SHOPPERS = Table(
    "shoppers",
    required("customer_id", "bigint"),
    optional("customer_name", "string"),
    required("email", "string"),
    required("gender", "string"),
    required("birth_year", "smallint"),
    required("signup_at", "date"),
    required("acq_source", "string"),
    required("signup_channel", "string"),
    required("grade", "string"),
    required("region", "string"),
    optional("zipcode", "string"),
)

WEB_ORDERS = Table(
    "web_orders",
    required("order_id", "bigint"),
    required("customer_id", "bigint", parent="shoppers"),
    required("ordered_at", "timestamp_ntz"),
    required("order_status", "string"),
    required("payment_method", "string"),
    required("channel", "string"),
    required("items_amount", "int", default=0),
    required("discount_amount", "int", default=0),
    required("shipping_fee", "int", default=0),
    required("total_amount", "int", default=0),
    optional(
        "shipment",
        "struct<carrier:string,region:string,status:string,"
        "shipped_at:timestamp_ntz,delivered_at:timestamp_ntz,delay_days:int>",
    ),
    optional(
        "redemption",
        "struct<coupon_id:bigint,discount_applied:int,redeemed_at:timestamp_ntz>",
    ),
)

ORDER_ITEMS = Table(
    "order_items",
    required("order_item_id", "bigint"),
    required("order_id", "bigint", parent="web_orders"),
    required("product_id", "bigint", parent="products"),
    required("seller_id", "bigint"),
    required("quantity", "int"),
    required("unit_price", "int"),
    required("item_discount", "int", default=0),
    required("item_status", "string"),
    optional(
        "review", "struct<rating:tinyint,has_photo:tinyint,created_at:timestamp_ntz>"
    ),
    optional(
        "return_requests",
        "array<struct<reason:string,requested_at:timestamp_ntz,refund_amount:int,status:string>>",
    ),
)

WEB_SESSIONS = Table(
    "web_sessions",
    required("session_id", "bigint"),
    optional("customer_id", "bigint", parent="shoppers"),
    optional("device", "string"),
    optional("channel", "string"),
    optional("started_at", "timestamp_ntz"),
    optional("duration_sec", "int"),
    optional("is_bounce", "tinyint"),
    optional("did_order", "tinyint"),
    optional("cart_status", "string"),
    optional("cart_lines", "array<struct<product_id:bigint,quantity:int>>"),
)

STORES = Table(
    "stores",
    required("store_id", "bigint"),
    required("store_name", "string"),
    required("store_format", "string"),
    required("opened_at", "date"),
    required("gross_area_m2", "int"),
    required("district_id", "bigint"),
    optional("district_name", "string"),
    optional("region_id", "bigint"),
    optional("region_name", "string"),
    optional("is_capital_area", "tinyint"),
    optional(
        "promotions",
        "array<struct<promotion_id:bigint,dept_category:string,promo_type:string,"
        "start_date:date,end_date:date,budget:decimal(14,2)>>",
    ),
)

STORE_PRODUCTS = Table(
    "store_products",
    required("product_id", "bigint"),
    required("tenant_id", "bigint"),
    required("store_id", "bigint", parent="stores"),
    required("dept_category", "string"),
    required("product_name", "string"),
    required("category", "string"),
    required("unit_price", "decimal(12,2)"),
    required("cost", "decimal(12,2)"),
    optional(
        "snapshots",
        "array<struct<snapshot_id:bigint,snapshot_date:date,on_hand_qty:int,safety_qty:int>>",
    ),
)

STORE_SALES = Table(
    "store_sales",
    required("sale_id", "bigint"),
    required("store_id", "bigint", parent="stores"),
    required("tenant_id", "bigint"),
    optional("member_id", "bigint", parent="shoppers"),
    required("employee_id", "bigint"),
    required("sold_at", "timestamp_ntz"),
    required("payment_method", "string"),
    required("sale_status", "string"),
    required("gross_amount", "decimal(14,2)"),
    required("discount_amount", "decimal(14,2)"),
    required("net_amount", "decimal(14,2)"),
    required("point_earned", "decimal(12,2)"),
)

SALE_ITEMS = Table(
    "sale_items",
    required("sale_item_id", "bigint"),
    required("sale_id", "bigint", parent="store_sales"),
    required("product_id", "bigint", parent="store_products"),
    required("quantity", "int"),
    required("unit_price", "decimal(12,2)"),
    required("line_discount", "decimal(12,2)"),
)

TITLES = Table(
    "titles",
    required("content_id", "bigint"),
    optional("title", "string"),
    optional("content_type", "string"),
    optional("release_year", "int"),
    optional("age_rating", "string"),
    optional("critic_score", "int"),
    optional("genres", "array<string>"),
    optional(
        "actors", "array<struct<actor_id:bigint,actor_name:string,role_type:string>>"
    ),
)

WATCH_HISTORY = Table(
    "watch_history",
    required("watch_id", "bigint"),
    optional("user_id", "bigint", parent="shoppers"),
    optional("content_id", "bigint", parent="titles"),
    optional("device_id", "bigint"),
    optional("watch_date", "date"),
    optional("watch_minutes", "int"),
    optional("completion_pct", "int"),
    optional("score", "int"),
)

TABLES = (
    CATEGORIES,
    PRODUCTS,
    SHOPPERS,
    WEB_ORDERS,
    ORDER_ITEMS,
    WEB_SESSIONS,
    STORES,
    STORE_PRODUCTS,
    STORE_SALES,
    SALE_ITEMS,
    TITLES,
    WATCH_HISTORY,
)
