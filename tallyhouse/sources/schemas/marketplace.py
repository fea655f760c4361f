"""Online marketplace schema: sixteen tables covering the catalogue, orders and fulfilment."""

from tallyhouse import labels
from tallyhouse.sources.table import StorageLayout, Table, optional, required

CATEGORY = Table(
    "category",
    required("category_id", "bigint"),
    optional("parent_id", "bigint", parent="category"),
    required("depth", "tinyint"),
    required("name", "string", width=100),
    required("sort_order", "int", default=0),
)

SELLERS = Table(
    "sellers",
    required("seller_id", "bigint"),
    required("seller_name", "string", width=120),
    required("seller_type", "string", width=10),
    required("region", "string", width=20),
    required("rating", "decimal(3,2)"),
    required("onboarded_at", "date"),
    required("status", "string", width=10),
)

PRODUCTS = Table(
    "products",
    required("product_id", "bigint"),
    required("seller_id", "bigint", parent="sellers"),
    required("category_id", "bigint", parent="category"),
    required("product_name", "string", width=200),
    required("brand", "string", width=80),
    required("list_price", "int"),
    required("cost", "int"),
    required("status", "string", width=10),
    required("launched_at", "date"),
)

CUSTOMERS = Table(
    "customers",
    required("customer_id", "bigint"),
    required("email", "string", width=160),
    required("gender", "string", width=2, values=labels.GENDERS),
    required("birth_year", "smallint"),
    required("signup_at", "date"),
    required("acq_source", "string", width=10, values=labels.ACQUISITION_SOURCES),
    required("signup_channel", "string", width=5, values=labels.STOREFRONTS),
    required("grade", "string", width=10),
    required("region", "string", width=20),
)

ADDRESSES = Table(
    "addresses",
    required("address_id", "bigint"),
    required("customer_id", "bigint", parent="customers"),
    required("region", "string", width=20),
    required("city", "string", width=40),
    required("zipcode", "string", width=10),
    required("is_default", "tinyint", values=(0, 1), default=0),
)

COUPONS = Table(
    "coupons",
    required("coupon_id", "bigint"),
    required("coupon_name", "string", width=100),
    required("discount_type", "string", width=10),
    required("value", "int"),
    required("min_spend", "int"),
    required("valid_from", "date"),
    required("valid_to", "date"),
)

SESSIONS = Table(
    "sessions",
    required("session_id", "bigint"),
    optional("customer_id", "bigint", parent="customers"),
    required("device", "string", width=10, values=labels.DEVICES),
    required("channel", "string", width=10, values=labels.TRAFFIC_CHANNELS),
    required("started_at", "timestamp_ntz"),
    required("duration_sec", "int"),
    required("is_bounce", "tinyint", values=(0, 1)),
    required("did_order", "tinyint", values=(0, 1)),
    filing=StorageLayout(month_of="started_at"),
)

ORDERS = Table(
    "orders",
    required("order_id", "bigint"),
    required("customer_id", "bigint", parent="customers"),
    required("ordered_at", "timestamp_ntz"),
    required("order_status", "string", width=10, values=labels.ORDER_STATUSES),
    required("payment_method", "string", width=12),
    required("channel", "string", width=5, values=labels.STOREFRONTS),
    required("items_amount", "bigint", default=0),
    required("discount_amount", "bigint", default=0),
    required("shipping_fee", "int", default=0),
    required("total_amount", "bigint", default=0),
    filing=StorageLayout(month_of="ordered_at"),
)

ORDER_ITEMS = Table(
    "order_items",
    required("order_item_id", "bigint"),
    required("order_id", "bigint", parent="orders"),
    required("product_id", "bigint", parent="products"),
    required("seller_id", "bigint", parent="sellers"),
    required("quantity", "int"),
    required("unit_price", "int"),
    required("item_discount", "int", default=0),
    required("item_status", "string", width=10, values=labels.LINE_STATUSES),
)

PAYMENTS = Table(
    "payments",
    required("payment_id", "bigint"),
    required("order_id", "bigint", parent="orders"),
    required("method", "string", width=12),
    required("pg_provider", "string", width=20),
    required("amount", "bigint"),
    required("status", "string", width=10, values=labels.PAYMENT_STATUSES),
    required("paid_at", "timestamp_ntz"),
)

SHIPMENTS = Table(
    "shipments",
    required("shipment_id", "bigint"),
    required("order_id", "bigint", parent="orders"),
    required("carrier", "string", width=20),
    required("region", "string", width=20),
    required("status", "string", width=10, values=labels.SHIPMENT_STATUSES),
    required("shipped_at", "timestamp_ntz"),
    optional("delivered_at", "timestamp_ntz"),
    required("delay_days", "int"),
)

RETURNS = Table(
    "returns",
    required("return_id", "bigint"),
    required("order_item_id", "bigint", parent="order_items"),
    required("reason", "string", width=20),
    required("requested_at", "timestamp_ntz"),
    required("refund_amount", "bigint"),
    required("status", "string", width=10, values=labels.RETURN_STATUSES),
)

REVIEWS = Table(
    "reviews",
    required("review_id", "bigint"),
    required("order_item_id", "bigint", parent="order_items"),
    required("customer_id", "bigint", parent="customers"),
    required("product_id", "bigint", parent="products"),
    required("rating", "tinyint", values=range(1, 6)),
    required("has_photo", "tinyint", values=(0, 1), default=0),
    required("created_at", "timestamp_ntz"),
)

CARTS = Table(
    "carts",
    required("cart_id", "bigint"),
    required("customer_id", "bigint", parent="customers"),
    required("status", "string", width=10, values=labels.CART_STATUSES),
    required("created_at", "timestamp_ntz"),
    optional("order_id", "bigint", parent="orders"),
    filing=StorageLayout(month_of="created_at"),
)

CART_ITEMS = Table(
    "cart_items",
    required("cart_item_id", "bigint"),
    required("cart_id", "bigint", parent="carts"),
    required("product_id", "bigint", parent="products"),
    required("quantity", "int"),
    required("added_at", "timestamp_ntz"),
)

COUPON_REDEMPTIONS = Table(
    "coupon_redemptions",
    required("redemption_id", "bigint"),
    required("coupon_id", "bigint", parent="coupons"),
    required("customer_id", "bigint", parent="customers"),
    required("order_id", "bigint", parent="orders"),
    required("discount_applied", "bigint"),
    required("redeemed_at", "timestamp_ntz"),
)

TABLES = (
    CATEGORY,
    SELLERS,
    PRODUCTS,
    CUSTOMERS,
    ADDRESSES,
    COUPONS,
    SESSIONS,
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    SHIPMENTS,
    RETURNS,
    REVIEWS,
    CARTS,
    CART_ITEMS,
    COUPON_REDEMPTIONS,
)
